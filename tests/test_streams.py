"""Streams resume from recorded progress: new files are added once, reruns add nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from builders import at, start
from frames import assert_same_rows, duckdb_rows, spark_rows
from gbhours import jobs
from gbhours.operators.intervals import allocation_intervals
from gbhours.streaming import state


def test_latest_state_and_counts_resume_over_new_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="gbhours-stream-")
    table = os.path.join(folder, "app_usage_events.parquet")
    events = spark.read.parquet(f"{small_dir}/app_usage_events.parquet")
    # Arrival in two parts: later rows (by guid hash) land in a second file set.
    part = F.abs(F.hash("guid")) % 2
    events.where(part == 0).write.parquet(table)
    jobs.stream_latest_app_state(spark, folder).count()
    jobs.stream_event_counts(spark, folder).count()
    events.where(part == 1).write.mode("append").parquet(table)
    for _ in range(2):
        latest = spark_rows(jobs.stream_latest_app_state(spark, folder))
        counts = spark_rows(jobs.stream_event_counts(spark, folder))
        _, want_latest = duckdb_rows(small_dir, state.LATEST_APP_STATE_SQL)
        _, want_counts = duckdb_rows(small_dir, state.EVENT_COUNTS_SQL)
        assert_same_rows(latest, want_latest, label="latest")
        assert_same_rows(counts, want_counts, label="counts")


def test_monthly_report_stream_ends_at_the_report_over_all_rows(spark, small_dir):
    streamed = jobs.stream_incremental_report(spark, small_dir)
    assert_same_rows(spark_rows(streamed), spark_rows(jobs.multi_window_report(spark, small_dir)), label="monthly reports")
