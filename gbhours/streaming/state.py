"""Streaming aggregations over the event log kept current in bucketed tables.

``latest_app_state``
    Each app's current allocation: the billable event with the greatest
    (created_at, guid).  The stream keeps the running maximum per app in
    Spark's state store; each batch's changed apps are upserted into the
    table, and a late event older than the stored latest cannot win.
``event_counts``
    Ten-minute tumbling windows of events and distinct apps per org.  The
    stream counts per (window, org, app) in the state store, so late rows
    still count; exact distinct apps come from the stored per-app counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.functions.billing import is_billable
from gbhours.sources.tables import EVENT_SCHEMA
from gbhours.sources.bucketed import BucketedTable
from gbhours.streaming.common import run_until_caught_up, state_dir, state_table, table_stream

LATEST_FIELDS = ("guid", "state", "memory_in_mb_per_instance", "instance_count", "org_guid", "space_name")
LATEST_SCHEMA = (
    "app_guid string, last_event_at timestamp_ntz, guid string, state string, "
    "memory_in_mb_per_instance int, instance_count int, org_guid string, space_name string"
)
COUNTS_SCHEMA = "window_start timestamp_ntz, org_guid string, app_guid string, events bigint"


def _latest(df: DataFrame) -> DataFrame:
    pick = F.max(F.struct(F.col("created_at"), *[F.col(c) for c in LATEST_FIELDS])).alias("s")
    return df.groupBy("app_guid").agg(pick).select(
        "app_guid", F.col("s.created_at").alias("last_event_at"), *[F.col(f"s.{c}").alias(c) for c in LATEST_FIELDS]
    )


def latest_app_state(spark: SparkSession, folder: str, max_files: int | None = None) -> BucketedTable:
    base = state_dir(spark, "latest_app_state", folder)
    table = state_table(spark, f"{base}/table", LATEST_SCHEMA)
    events = table_stream(spark, folder, "app_usage_events", EVENT_SCHEMA, max_files)
    changed = _latest(events.where(is_billable("state")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The stored row and the batch's row compete; the later (time, guid) wins.
        table.revise(batch, lambda current, new: _latest(current.unionByName(new).withColumnRenamed("last_event_at", "created_at")))

    query = (
        changed.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{base}/progress")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return table


def ten_minute_start(ts):
    return F.window(ts, "10 minutes").start.cast("timestamp_ntz")


def event_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> BucketedTable:
    base = state_dir(spark, "event_counts", folder)
    # Most events are recent, so a batch touches the buckets of few days.
    table = state_table(spark, f"{base}/table", COUNTS_SCHEMA, F.date_format("window_start", "yyyy-MM-dd"))
    events = table_stream(spark, folder, "app_usage_events", EVENT_SCHEMA, max_files)
    per_app = events.groupBy(
        ten_minute_start(F.col("created_at")).alias("window_start"), "org_guid", "app_guid"
    ).agg(F.count(F.lit(1)).alias("events"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The state store emits the new running count of every changed key.
        table.upsert(batch, ["window_start", "org_guid", "app_guid"])

    query = (
        per_app.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{base}/progress")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return table


def window_counts(per_app: DataFrame) -> DataFrame:
    """Events and distinct apps per (ten-minute window, org) from the stored per-app counts."""
    out = per_app.groupBy("window_start", "org_guid").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("apps")
    )
    return out.select(
        "window_start",
        F.timestamp_add("MINUTE", F.lit(10), F.col("window_start")).alias("window_end"),
        "org_guid",
        "events",
        "apps",
    )


# Reference SQL (DuckDB) of the final results over all rows, used by the tests.

LATEST_APP_STATE_SQL = """
SELECT app_guid, s.created_at AS last_event_at, s.guid, s.state, s.memory_in_mb_per_instance, s.instance_count,
       s.org_guid, s.space_name
FROM (SELECT app_guid, max({'created_at': created_at, 'guid': guid, 'state': state,
                            'memory_in_mb_per_instance': memory_in_mb_per_instance,
                            'instance_count': instance_count, 'org_guid': org_guid, 'space_name': space_name}) AS s
      FROM app_usage_events WHERE state IN ('STARTED', 'STOPPED') GROUP BY app_guid)
"""

EVENT_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, created_at) + INTERVAL 10 MINUTE AS window_end,
       org_guid, count(*) AS events, count(DISTINCT app_guid) AS apps
FROM app_usage_events GROUP BY 1, 2, 3
"""
