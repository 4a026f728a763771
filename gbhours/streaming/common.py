"""Shared pieces of the streaming jobs: sources, state folders and running a stream to completion.

Every stream keeps its progress (the source offsets and any aggregation
state) in a checkpoint folder under the shared ``spark.checkpoint.dir``,
keyed by job and source, so a restarted job resumes where it stopped and
neither loses nor repeats input.  Sinks are written with ``foreachBatch``
so that replaying a batch after a failure rewrites the same output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gbhours.session import checkpoint_dir
from gbhours.sources.bucketed import BucketedTable, by_hash

# Optional setting naming where streams keep progress and tables; by
# default a folder under the shared checkpoint folder.
STATE_DIR_CONF = "spark.gbhours.state.dir"

# Into how many buckets streams cut their tables; a batch rewrites only those
# that it touches.  Set it before the first run, to some times the number of
# files that a batch should touch at most.
STATE_BUCKETS_CONF = "spark.gbhours.state.buckets"
# Goes up when stored tables change their shape; streams then start anew.
STATE_LAYOUT = 3


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``<folder>/<name>.parquet`` (a file or a folder of parts).

    New files that appear under the table are picked up in later batches.
    """
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The bracket makes the path a pattern, so a single-file table streams too.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of one job's progress and tables for one source."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    root = spark.conf.get(STATE_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "gbhours-streams")
    return os.path.join(root, f"{job}-{STATE_LAYOUT}", key)


def state_table(spark: SparkSession, path: str, schema: str, bucket: Column | None = None) -> BucketedTable:
    """A table that a stream revises, in buckets of apps if nothing else is said."""
    buckets = int(spark.conf.get(STATE_BUCKETS_CONF, "32"))
    return BucketedTable(spark, path, schema, by_hash("app_guid", buckets) if bucket is None else bucket)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until a stream started with ``availableNow`` has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
