"""What stands behind a bill: its items by app, and the events that make up each figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gbhours.functions.billing import MB_SECONDS_PER_GB_HOUR, exact_mb_seconds, tier_of
from gbhours.operators import events as ev_ops
from gbhours.operators import opening as open_ops
from gbhours.operators.events import LEDGER_COLUMNS
from gbhours.operators.report import EXCLUDED_ORG_KEYS, named_orgs
from gbhours.plans.billing import BillingPlan

#: Memory-seconds in a hundredth of a GB-hour.
HUNDREDTH = MB_SECONDS_PER_GB_HOUR // 100
CELL = ("w", "org_name", "space_name", "tier")


def _billed(rows: DataFrame, orgs: DataFrame) -> DataFrame:
    """Rows of known organizations that are billed, with their names."""
    named = named_orgs(orgs).where(~F.col("name_key").isin(*EXCLUDED_ORG_KEYS))
    return rows.join(named.drop("name_key"), "org_guid")


def explain_report(plan: BillingPlan) -> DataFrame:
    """One row for each ledger row and event behind it, with the memory-seconds that it adds.

    Where several events give the same ledger row, it counts once, so only
    the least guid carries the amount.  Rows from the inventory have no event.
    """
    keep = ("guid",)
    changes = ev_ops.signed_deltas(ev_ops.window_events(plan.events, plan.wins, keep), keep)
    openings = open_ops.event_openings(plan.events, plan.wins, keep)
    inventory = plan.inventory_openings.withColumn("guid", F.lit(None).cast("string"))
    columns = ["w", *LEDGER_COLUMNS]
    rows = changes.unionByName(openings.drop("rule")).unionByName(inventory.drop("rule")).distinct()
    first = F.row_number().over(Window.partitionBy(*columns).orderBy("guid")) == 1
    amount = F.when(F.col("first"), exact_mb_seconds("memory_in_mb_per_instance", "instance_count", "dt"))
    return _billed(rows.withColumn("first", first), plan.orgs).select(
        "w", "org_name", *LEDGER_COLUMNS, tier_of("memory_in_mb_per_instance").alias("tier"), F.col("guid").alias("event_guid"), amount.alias("mb_seconds")
    )


def _app_names(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Each app's name in its latest event, or in the table of apps if it has none."""
    latest = events.groupBy("app_guid").agg(F.max(F.struct("created_at", "guid", "app_name")).alias("e"))
    named = apps.select(F.col("guid").alias("app_guid"), "name")
    return latest.join(named, "app_guid", "full").select("app_guid", F.when(F.col("e").isNull(), F.col("name")).otherwise(F.col("e.app_name")).alias("app_name"))


def itemized_bill(plan: BillingPlan, apps: DataFrame) -> DataFrame:
    """The GB-hours of each app in each organization name, space and tier; they add up to the billed figure.

    Items are rounded down to hundredths.  The hundredths still missing go to
    those that lost most, the least app_guid first among equals.  What an item
    lost is a whole number below ``HUNDREDTH``, so counts of equal losses find
    the last ones to get something, however many apps share a cell.
    """
    usage = _billed(plan.app_mb_seconds.where("mb_seconds IS NOT NULL"), plan.orgs)
    items = usage.groupBy(*CELL, "app_guid").agg(F.sum("mb_seconds").cast("decimal(28,0)").alias("mb"))
    lost = F.pmod("mb", F.lit(HUNDREDTH).cast("decimal(28,0)")).cast("int")
    items = items.withColumn("lost", lost).withColumn("whole", ((F.col("mb") - F.col("lost")) / HUNDREDTH).cast("decimal(28,0)"))
    total = plan.tier_usage.where("total_gb_hours IS NOT NULL").select(*CELL, (F.col("total_gb_hours") * 100).cast("decimal(28,0)").alias("total"))

    def same(*keys: str) -> Column:
        found = F.lit(True)
        for key in keys:  # names may be null
            found = found & F.col(f"i.{key}").eqNullSafe(F.col(f"c.{key}"))
        return found

    losses = items.groupBy(*CELL, "lost").agg(F.count("*").alias("n"), F.sum("whole").alias("whole"))
    cell = Window.partitionBy(*CELL)
    losses = losses.select(
        *CELL, "lost", F.sum("whole").over(cell).alias("given"), (F.sum("n").over(cell.orderBy(F.desc("lost"))) - F.col("n")).alias("before")
    )
    missing = losses.alias("i").join(total.alias("c"), same(*CELL)).select("i.*", (F.col("total") - F.col("given")).alias("missing"))
    place = F.row_number().over(Window.partitionBy(*CELL, "lost").orderBy("app_guid"))
    filled = items.withColumn("place", place).alias("i").join(missing.alias("c"), same(*CELL, "lost"))
    extra = F.when(F.col("before") + F.col("place") <= F.col("missing"), 1).otherwise(0)
    bill = filled.select("i.*", ((F.col("i.whole") + extra) / 100).cast("decimal(38,2)").alias("gb_hours"))
    return bill.join(_app_names(plan.events, apps), "app_guid", "left").select(*CELL, "app_guid", "app_name", "gb_hours")


def _bill(org_name: Column) -> Column:
    """A folder name for each organization name, whatever characters that has."""
    return F.sha1(F.coalesce(org_name, F.lit("")).cast("binary"))


def store_bills(items: DataFrame, path: str) -> None:
    """Replaces the bills under ``path``: a folder for each organization name."""
    dealt = items.withColumn("bill", _bill(F.col("org_name"))).hint("rebalance", "bill")
    dealt.write.mode("overwrite").partitionBy("bill").parquet(path)


def read_bills(spark: SparkSession, path: str, org_name: str | None = None) -> DataFrame:
    """All stored items, or those of one organization name; only its files are read."""
    bills = spark.read.parquet(path)
    return (bills if org_name is None else bills.where(F.col("bill") == _bill(F.lit(org_name)))).drop("bill")
