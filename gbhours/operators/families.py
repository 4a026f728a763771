"""Package families: apps connected through shared deployed packages.

Two apps are linked when the same package guid appears on events of
both; families are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import TIER_LABELS, round_gb_hours
from gbhours.operators.components import connected_components
from gbhours.operators.report import EXCLUDED_ORG_KEYS, TIER_COLUMNS


def app_package_links(events: DataFrame) -> DataFrame:
    return events.where(F.col("package_guid").isNotNull()).select("app_guid", "package_guid").distinct()


def package_families(events: DataFrame) -> DataFrame:
    """One row per app of the log: its family (least app guid of its component) and family size."""
    links = app_package_links(events)
    # A widely shared package links each of its apps to the first, not to each other.
    hubs = links.groupBy("package_guid").agg(F.min("app_guid").alias("hub"))
    found = connected_components(links.join(hubs, "package_guid"), "app_guid", "hub")
    apps = events.select("app_guid").distinct().join(found, F.col("app_guid") == F.col("node"), "left")
    labels = apps.select("app_guid", F.coalesce("component", "app_guid").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "label").select("app_guid", F.col("label").alias("family"), "family_size")


def family_usage(gb_hours: DataFrame, families: DataFrame) -> DataFrame:
    """Window GB-hours per package family; an app without a family row is its own family."""
    joined = gb_hours.join(families.select("app_guid", "family"), "app_guid", "left")
    fam = F.coalesce(F.col("family"), F.col("app_guid"))
    return joined.groupBy(fam.alias("family")).agg(
        F.count_distinct("app_guid").alias("apps"), F.sum("gb_hours").alias("gb_hours")
    )


def family_usage_report(mb_seconds: DataFrame, orgs: DataFrame, families: DataFrame) -> DataFrame:
    """The chargeback report by package family; usage of unknown and excluded orgs is left out."""
    billed = orgs.where(~F.lower("name").isin(*EXCLUDED_ORG_KEYS)).select(F.col("guid").alias("org_guid"))
    joined = mb_seconds.join(billed, "org_guid", "left_semi").join(families.select("app_guid", "family"), "app_guid", "left")
    sums = [F.sum(F.when(F.col("tier") == t, F.col("mb_seconds"))).alias(c) for t, c in zip(TIER_LABELS, TIER_COLUMNS, strict=True)]
    rows = joined.groupBy(F.coalesce("family", "app_guid").alias("family")).agg(F.count_distinct("app_guid").alias("apps"), *sums)
    tiers = [F.coalesce(round_gb_hours(F.col(c)), F.lit(0)).cast("decimal(38,2)") for c in TIER_COLUMNS]
    total = F.when(F.coalesce(*TIER_COLUMNS).isNotNull(), sum(tiers[1:], tiers[0])).cast("decimal(38,2)")
    return rows.select("family", "apps", total.alias("total_gb_hours"), *(t.alias(c) for t, c in zip(tiers, TIER_COLUMNS, strict=True)))


# Reference SQL (DuckDB): components by recursive reachability, used by the tests.
FAMILY_CTES = """
links AS (
    SELECT DISTINCT app_guid, package_guid FROM app_usage_events WHERE package_guid IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.app_guid AS a, b.app_guid AS b FROM links a JOIN links b ON a.package_guid = b.package_guid
),
reach(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
),
log_apps AS (SELECT DISTINCT app_guid FROM app_usage_events),
fam AS (
    SELECT log_apps.app_guid, least(coalesce(min(r.b), log_apps.app_guid), log_apps.app_guid) AS family
    FROM log_apps LEFT JOIN reach r ON r.a = log_apps.app_guid GROUP BY log_apps.app_guid
)
"""

PACKAGE_FAMILIES_SQL = f"""
WITH RECURSIVE {FAMILY_CTES.strip()}
SELECT app_guid, family, count(*) OVER (PARTITION BY family) AS family_size FROM fam
"""
