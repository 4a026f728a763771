"""Fast approximate summaries for dashboards.

Distinct counts use HyperLogLog++ sketches and percentiles use Spark's
quantile summaries; both merge map-side, so the busiest app or org costs
one small sketch per task.  The heavy-app list counts exactly in one
grouped pass: the threshold comes from the table's row count, which
Parquet answers from file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (0.5, 0.9, 0.99)


def approx_distinct_apps(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct apps per org and calendar month (a sketch of 2**``sketch_bits`` slots; nearly exact for small counts)."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return events.groupBy("org_guid", month).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("app_guid", F.lit(sketch_bits))).cast("double").alias("apps_estimate")
    )


def approx_memory_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of memory per instance for STARTED and STOPPED events."""
    q = F.percentile_approx("memory_in_mb_per_instance", list(PERCENTILES), accuracy)
    per_state = events.where(F.col("state").isin("STARTED", "STOPPED")).groupBy("state").agg(q.alias("q"))
    return per_state.select(
        "state",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_apps(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Apps producing at least ``min_share`` of all events, with their share."""
    total = events.count()
    if total == 0:
        return events.sparkSession.createDataFrame([], "app_guid string, share double")
    per_app = events.groupBy("app_guid").agg(F.count(F.lit(1)).alias("n"))
    return per_app.where(F.col("n") >= F.lit(min_share * total)).select(
        "app_guid", (F.col("n") / F.lit(float(total))).alias("share")
    )
