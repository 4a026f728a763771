"""Flagging events that arrive late relative to the stream's event-time progress.

An event is late when its ``created_at`` lies more than ``allowed`` behind
the greatest ``created_at`` of all earlier batches.  Events of one batch
arrive together and do not make each other late.  Every batch stores its own
greatest time under its batch id; a replayed batch is compared with the same
earlier batches again and flags the same rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.functions.billing import micros_between, ntz
from gbhours.sources.tables import EVENT_SCHEMA
from gbhours.streaming.common import run_until_caught_up, state_dir, table_stream

LATE_SCHEMA = (
    "guid string, app_guid string, org_guid string, created_at timestamp_ntz, "
    "seen_up_to timestamp_ntz, late_seconds double"
)


def flag_late(batch: DataFrame, seen_up_to: datetime | None, allowed: timedelta) -> DataFrame:
    """Rows of ``batch`` that lie more than ``allowed`` behind ``seen_up_to``; none if that is None."""
    seen = F.lit(None).cast("timestamp_ntz") if seen_up_to is None else ntz(seen_up_to)
    late = micros_between(F.col("created_at"), seen) / 1e6
    rows = batch.select("guid", "app_guid", "org_guid", "created_at", seen.alias("seen_up_to"), late.alias("late_seconds"))
    return rows.where(F.col("late_seconds") > allowed.total_seconds())


def late_events(
    spark: SparkSession, folder: str, allowed: timedelta = timedelta(hours=1), max_files: int | None = None
) -> str:
    """Run the flagging stream until caught up; returns the folder of flagged events."""
    base = state_dir(spark, f"late_events_{int(allowed.total_seconds())}", folder)
    flagged, marks = f"{base}/late", f"{base}/marks"
    events = table_stream(spark, folder, "app_usage_events", EVENT_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if batch_id:
            stored = batch.sparkSession.read.schema("seen_up_to timestamp_ntz, batch_id bigint").parquet(marks)
            seen = stored.where(F.col("batch_id") < batch_id).agg(F.max("seen_up_to")).first()[0]
        flag_late(batch, seen, allowed).write.mode("overwrite").parquet(f"{flagged}/batch_id={batch_id}")
        top = batch.agg(F.max("created_at").alias("seen_up_to"))
        top.write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")

    query = (
        events.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{base}/progress")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return flagged
