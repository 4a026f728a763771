"""Continuous ingestion of event dump lines: parsed rows to the event table, bad lines to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gbhours.sources.dumps import loadable, parse_lines
from gbhours.streaming.common import run_until_caught_up, state_dir, table_stream

DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
KIND = "app_usage_events"


def ingest_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    """Parse one batch; each output is written under its batch id, so a replay overwrites it."""
    parsed = parse_lines(batch, KIND)
    loadable(parsed, KIND).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    counted = F.col("field_count_ok")
    reasons = F.array(
        F.when(~counted, F.lit("field_count")),
        F.when(counted & F.col("bad_value"), F.lit("bad_value")),
        F.when(counted & F.col("null_required"), F.lit("null_required")),
    )
    bad = parsed.select("source_file", "line_no", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")


def ingest_dumps(spark: SparkSession, folder: str, max_files: int | None = None) -> tuple[str, str]:
    """Run the ingestion stream until it has caught up; returns (target, quarantine) folders.

    Repeated guids are kept in the target; they are caught later by the
    checks on the loaded tables.
    """
    base = state_dir(spark, "ingest_dumps", folder)
    target, quarantine = f"{base}/events", f"{base}/quarantine"
    lines = table_stream(spark, folder, "dump_lines", DUMP_LINE_SCHEMA, max_files)
    lines = lines.where(F.col("source_file").startswith(KIND))
    query = (
        lines.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, target, quarantine))
        .option("checkpointLocation", f"{base}/progress")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return target, quarantine


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")
