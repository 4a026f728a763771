"""The usage ledger and per-app usage.

The ledger is the distinct union of the signed deltas and all opening
rows; each row is an allocation that lasts ``dt`` seconds up to the window
end.  Summing ``memory x instances x dt`` per app gives its memory-seconds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import exact_mb_seconds, gb_hours_double, tier_of
from gbhours.operators.events import LEDGER_COLUMNS

WEEK_SECONDS = 604_800
USAGE_KEYS = ("app_guid", "org_guid", "space_name", "tier")


def usage_ledger(*parts: DataFrame, tasks: int | None = None, by_week: bool = False) -> DataFrame:
    """Distinct union of ledger parts (each with ``w`` and the ledger columns), plus the tier.

    A row equal in all columns to another, from any part, appears once.
    The distinct shuffles on all nine columns, time included, so the
    busiest app spreads over many tasks.  With several windows, ``tasks`` says
    into how many an app's rows of one window are dealt instead; their sums
    then need no further shuffle.  Where windows are long, ``by_week`` deals
    each week of an app by itself, so that a busy app is not one task.
    """
    cols = ("w", *LEDGER_COLUMNS)
    union = reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])
    if tasks and by_week:
        union = union.withColumn("week", F.floor(F.col("dt") / WEEK_SECONDS)).repartition(tasks, "w", "app_guid", "week")
    elif tasks:
        union = union.repartition(tasks, "w", "app_guid")
    return union.distinct().drop("week").withColumn("tier", tier_of("memory_in_mb_per_instance"))


def app_mb_seconds(ledger: DataFrame) -> DataFrame:
    """Exact memory-seconds per window, app, org guid, space name and tier.

    Rows whose product is NULL are skipped; a group of only such rows is
    NULL.  Partial aggregation runs before the shuffle.
    """
    return ledger.groupBy("w", *USAGE_KEYS).agg(
        F.sum(exact_mb_seconds("memory_in_mb_per_instance", "instance_count", "dt"))
        .cast("decimal(28,0)")
        .alias("mb_seconds")
    )


def app_gb_hours(mb_seconds: DataFrame) -> DataFrame:
    """Per-app GB-hours, unrounded, beside the exact memory-seconds."""
    return mb_seconds.withColumn("gb_hours", gb_hours_double(F.col("mb_seconds")))


def preview_usage(gb_hours: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` per-app rows in a fixed order, for checking a run."""
    return (
        gb_hours.orderBy("app_guid", "org_guid", "space_name", "tier")
        .limit(n)
        .select("app_guid", "org_guid", "space_name", "gb_hours", "tier")
    )
