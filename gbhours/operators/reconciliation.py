"""The bill beside what the apps really had allocated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import MB_SECONDS_PER_GB_HOUR, micros_between, ntz
from gbhours.operators.window import BillingWindows


def gb_hours_sql(mb_micros: str) -> str:
    """SQL for exact GB-hours, rounded half away from zero to hundredths, of a column of memory-microseconds."""
    unit = MB_SECONDS_PER_GB_HOUR * 1_000_000
    hundredths = f"(abs({mb_micros}) * 200 + {unit}) div {2 * unit}"
    return f"CAST(CAST(if({mb_micros} < 0, -1, 1) * ({hundredths}) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2))"


def billing_reconciliation(mb_seconds: DataFrame, intervals: DataFrame, wins: BillingWindows) -> DataFrame:
    """Billed and allocated GB-hours of each app whose allocation is known for the whole window.

    ``difference_gb_hours`` is positive for an app that was billed too much.
    """
    start, end = ntz(wins.t_start), ntz(wins.t_end)
    shared = micros_between(F.greatest("valid_from", start), F.least(F.coalesce("valid_to", end), end))
    held = F.col("allocated_mb").cast("decimal(19,0)") * F.greatest(shared, F.lit(0)).cast("decimal(18,0)")
    allocated = intervals.where(F.col("valid_from") < end).groupBy("app_guid").agg(
        F.min("valid_from").alias("since"), F.coalesce(F.sum(held), F.lit(0)).cast("decimal(33,0)").alias("allocated")
    )
    billed = mb_seconds.groupBy("app_guid").agg((F.sum("mb_seconds").cast("decimal(26,0)") * 1_000_000).cast("decimal(33,0)").alias("billed"))
    both = allocated.where(F.col("since") <= start).join(billed, "app_guid", "left").select(
        "app_guid", "allocated", F.coalesce("billed", F.lit(0)).cast("decimal(33,0)").alias("billed")
    )
    return both.withColumn("difference", F.col("billed") - F.col("allocated")).selectExpr(
        "app_guid", *(f"{gb_hours_sql(name)} AS {name}_gb_hours" for name in ("billed", "allocated", "difference"))
    )
