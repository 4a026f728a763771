"""The process inventory: one row per process with its app, space and org.

Built by inner equi-joins of the operational tables; every table can be
large, so joins are left to Catalyst and AQE (sort-merge, switched to
broadcast at run time only when a side's measured size is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import is_billable, ntz
from gbhours.operators.window import BillingWindows
from gbhours.sources.tables import INVENTORY_COLUMNS


def build_inventory(processes: DataFrame, apps: DataFrame, spaces: DataFrame, orgs: DataFrame) -> DataFrame:
    """processes -> apps -> spaces -> organizations, inner joins; values copied unchanged."""
    p = processes.select("app_guid", "created_at", "updated_at", "memory", "instances", "state")
    a = apps.select(F.col("guid").alias("app_guid"), F.col("name").alias("app_name"), "space_guid")
    s = spaces.select(F.col("guid").alias("space_guid"), F.col("name").alias("space_name"), F.col("organization_id"))
    o = orgs.select(F.col("id").alias("organization_id"), F.col("guid").alias("org_guid"))
    joined = p.join(a, "app_guid").join(s, "space_guid").join(o, "organization_id")
    return joined.select(*INVENTORY_COLUMNS)


def is_running(state: str = "state", instances: str = "instances"):
    return (F.col(state) == "STARTED") & (F.col(instances) > 0)


def running_inventory(inventory: DataFrame, wins: BillingWindows) -> DataFrame:
    """Processes STARTED with instances > 0 whose last change lies strictly before the window."""
    changed = F.coalesce(F.col("updated_at"), F.col("created_at"))
    return inventory.where(is_running() & (changed < ntz(wins.t_start)))


def quiet_running_apps(inventory: DataFrame, orgs: DataFrame, in_window: DataFrame) -> DataFrame:
    """Running inventory rows of apps without a billable in-window event, with the org name."""
    running = inventory.where(is_running())
    named = running.join(orgs.select(F.col("guid").alias("org_guid"), F.col("name").alias("org_name")), "org_guid")
    quiet = named.join(in_window.select("app_guid").distinct(), "app_guid", "left_anti")
    return quiet.select("app_guid", "app_name", "org_name", "space_name", "instances", "memory").orderBy("app_name")


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Per org: processes, distinct apps, running processes and the memory they hold."""
    running = is_running()
    return inventory.groupBy("org_guid").agg(
        F.count(F.lit(1)).alias("processes"),
        F.count_distinct("app_guid").alias("apps"),
        F.count_if(F.coalesce(running, F.lit(False))).alias("running_processes"),
        F.coalesce(
            F.sum(F.when(running, F.col("memory").cast("bigint") * F.col("instances").cast("bigint"))),
            F.lit(0).cast("bigint"),
        ).alias("allocated_mb"),
    )


def inventory_event_mismatch(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Apps whose latest billable event and inventory disagree on whether they run."""
    billable = events.where(is_billable("state"))
    latest = billable.groupBy("app_guid").agg(
        F.max(
            F.struct(
                F.col("created_at"),
                ((F.col("state") == "STARTED") & (F.col("instance_count") > 0)).alias("running"),
            )
        ).alias("m")
    )
    latest = latest.select("app_guid", F.col("m.created_at").alias("last_event_at"), F.col("m.running").alias("event_running"))
    inv = inventory.groupBy("app_guid").agg(
        F.max(F.coalesce(is_running(), F.lit(False))).alias("inventory_running")
    )
    both = latest.join(inv, "app_guid")
    return both.where(F.col("event_running") != F.col("inventory_running")).select(
        "app_guid", "last_event_at", "event_running", "inventory_running"
    )
