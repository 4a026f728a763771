"""Windows billed from daily sums equal those billed from the events."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from builders import at, start, stop
from frames import assert_same_rows, spark_rows
from gbhours import jobs


def test_history_of_daily_usage(spark, small_dir):
    found = spark_rows(jobs.daily_usage_history(spark, small_dir).where("day >= '2026-02-15' AND day < '2026-03-15'"))
    assert_same_rows(found, spark_rows(jobs.daily_org_usage(spark, small_dir)), label="days")
