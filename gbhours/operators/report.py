"""From per-app memory-seconds to the chargeback report.

Usage is pre-aggregated per org guid, space and tier before it meets the
organizations table, then grouped by case-insensitive org name.  Rounding
to hundredths happens once per (org name, space, tier); the space total
adds the rounded tier values.  The wide report is one grouped aggregate
with one conditional sum per tier (a single shuffle, no self-joins).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gbhours.functions.billing import TIER_LABELS, round_gb_hours
from gbhours.session import materialize

# The platform's own organization, compared case-insensitively, is not billed.
EXCLUDED_ORG_KEYS = ("paas",)

# Report columns per tier, in tier order, and the CSV header of the report.
TIER_COLUMNS = ("gb_hours_0_to_0_5gb", "gb_hours_0_5_to_1gb", "gb_hours_1_to_2gb", "gb_hours_over_2gb")
REPORT_COLUMNS = ("org_name", "space_name", "total_gb_hours", *TIER_COLUMNS)
REPORT_HEADER = (
    "App",
    "Space Name",
    "Total GB Hours",
    "0GB <= x <= 0.5GB",
    "0.5GB < x <= 1GB",
    "1GB < x <= 2GB",
    "2GB < x",
)


def org_display_names(orgs: DataFrame, excluded=EXCLUDED_ORG_KEYS) -> DataFrame:
    """One row per lower-cased org name: the spelling shown, how many orgs share it, excluded flag."""
    return (
        orgs.groupBy(F.lower("name").alias("name_key"))
        .agg(F.min("name").alias("org_name"), F.count(F.lit(1)).alias("org_count"))
        .withColumn("excluded", F.col("name_key").isin(*excluded))
    )


def org_keys(orgs: DataFrame) -> DataFrame:
    return orgs.select(F.col("guid").alias("org_guid"), F.lower("name").alias("name_key"))


def named_orgs(orgs: DataFrame) -> DataFrame:
    """Each org guid with its name key and the spelling shown for that key (all orgs considered)."""
    key = F.lower("name")
    return orgs.select(
        F.col("guid").alias("org_guid"),
        key.alias("name_key"),
        F.min("name").over(Window.partitionBy(key)).alias("org_name"),
    )


def tier_usage(mb_seconds: DataFrame, orgs: DataFrame, tasks: int | None = None) -> DataFrame:
    """GB-hours per window, org name, space name and tier, rounded half away from zero.

    Usage of org guids missing from ``orgs`` is dropped by the inner join.
    ``tasks`` is how many tasks share the usage of many windows.
    Columns: w, name_key, org_name, space_name, tier, total_gb_hours.
    """
    if tasks:
        mb_seconds = mb_seconds.repartition(tasks, "w", "org_guid")
    per_org = mb_seconds.groupBy("w", "org_guid", "space_name", "tier").agg(F.sum("mb_seconds").alias("mb"))
    named = per_org.join(named_orgs(orgs), on="org_guid", how="inner")
    if tasks:  # the report of each window is put together where the usage of its names meets
        named = named.repartition(tasks, "w", "name_key")
    grouped = named.groupBy("w", "name_key", "org_name", "space_name", "tier").agg(F.sum("mb").alias("mb"))
    return grouped.select(
        "w", "name_key", "org_name", "space_name", "tier", round_gb_hours(F.col("mb")).alias("total_gb_hours")
    )


def space_totals(tiers: DataFrame) -> DataFrame:
    """Total per org name and space, added up from the already rounded tier values."""
    return tiers.groupBy("w", "name_key", "org_name", "space_name").agg(
        F.sum("total_gb_hours").alias("total_gb_hours")
    )


def report_with_tiers(tiers: DataFrame, excluded=EXCLUDED_ORG_KEYS) -> DataFrame:
    """The report before missing tiers are filled: tier columns stay NULL when absent.

    Columns: w, name_key, org_name, space_name, total_gb_hours and one
    ``raw_<tier column>`` per tier.
    """
    aggs = [F.sum("total_gb_hours").alias("total_gb_hours")]
    for label, name in zip(TIER_LABELS, TIER_COLUMNS):
        aggs.append(F.sum(F.when(F.col("tier") == label, F.col("total_gb_hours"))).alias(f"raw_{name}"))
    wide = tiers.groupBy("w", "name_key", "org_name", "space_name").agg(*aggs)
    return wide.where(~F.col("name_key").isin(*excluded))


def usage_report(wide: DataFrame) -> DataFrame:
    """The chargeback report: missing tiers print as 0, sorted by org name key and space."""
    cols = [F.coalesce(F.col(f"raw_{name}"), F.lit(0).cast("decimal(38,2)")).alias(name) for name in TIER_COLUMNS]
    return wide.select("w", "name_key", "org_name", "space_name", "total_gb_hours", *cols)


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy("w", "name_key", "space_name")


def csv_text(c: Column) -> Column:
    """A CSV text field: quoted (inner quotes doubled) when it holds , \" CR or LF, or is empty."""
    c = F.coalesce(c, F.lit(""))
    needs_quotes = c.rlike('[,"\r\n]') | (c == "")
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def numbered(ordered: DataFrame, name: str, first: int = 1) -> DataFrame:
    """Ordered rows with consecutive numbers, given without a task that sees all rows.

    Sorting leaves one range of rows to each task.  Every row is stored with
    its place in its range; the sizes of the ranges before it do the rest.
    """
    placed = materialize(ordered.select(F.monotonically_increasing_id().alias("place"), "*"), "numbered")
    part = F.shiftright("place", 33)  # the upper bits name the task, the lower ones count its rows
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = accumulate((size for _, size in sizes), initial=first)
    offsets = ordered.sparkSession.createDataFrame(
        [(task, start - (task << 33)) for (task, _), start in zip(sizes, starts)], "part bigint, offset bigint"
    )
    placed = placed.withColumn("part", part).join(F.broadcast(offsets), "part")  # one row for each task of the sort
    return placed.select((F.col("place") + F.col("offset")).alias(name), *ordered.columns)


def report_csv_lines(wide: DataFrame) -> DataFrame:
    """The report file as numbered text lines: the header, then one line per row in report order.

    The rows are stored in order first; see :func:`numbered`.
    """
    fields = [csv_text(F.col("org_name")), csv_text(F.col("space_name"))]
    fields.append(F.coalesce(F.col("total_gb_hours").cast("string"), F.lit("")))
    fields += [F.coalesce(F.col(f"raw_{name}").cast("string"), F.lit("0")) for name in TIER_COLUMNS]
    lines = wide.orderBy("w", "name_key", "space_name").select(F.concat_ws(",", *fields).alias("line"))
    rows = numbered(lines, "line_no", first=2)
    header = wide.sparkSession.createDataFrame([(1, ",".join(REPORT_HEADER))], "line_no bigint, line string")
    return header.unionByName(rows)
