"""Complete runs: written files, registered views, streams over several batches, environments billed together."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from builders import ONE_DAY, at, plan, start, stop
from gbhours import jobs
from gbhours.operators import reconciliation
from gbhours.operators.intervals import allocation_intervals
from gbhours.operators.report import REPORT_COLUMNS
from gbhours.operators.window import DEFAULT_WINDOW
from gbhours.plans.billing import single
from gbhours.session import output_dir
from gbhours.sources.tables import EVENT_SCHEMA, Tables
from gbhours.streaming import late


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_run_writes_the_file_that_its_lines_describe(spark, small_dir):
    report = jobs.usage_report(spark, small_dir)
    lines = [r["line"] for r in jobs.report_csv_lines(spark, small_dir).orderBy("line_no").collect()]
    with open(output_dir(spark, "report.csv"), encoding="utf-8") as file:
        assert file.read().splitlines() == lines
    assert len(lines) == report.count() + 1


def test_stage_views_hold_the_columns_of_their_jobs(spark, small_dir):
    counts = {r["stage"]: r["row_count"] for r in jobs.report_stages(spark, small_dir).collect()}
    for name in ("report_window", "tier_usage"):
        wins = DEFAULT_WINDOW
        own = getattr(jobs, name)(spark, small_dir, wins)
        assert spark.table(name).columns == own.columns
        assert _rows(spark.table(name)) == _rows(own) and counts[name] == own.count()


def test_late_events_are_those_behind_earlier_batches(spark):
    folder = tempfile.mkdtemp(prefix="gbhours-late-")
    table = os.path.join(folder, "app_usage_events.parquet")
    flagged = []
    # Three deliveries: the first spans a day, the second comes in time, the third brings one late event.
    for batch in ([start("a", "o", at(20, 1)), stop("a", "o", at(21, 1))], [start("b", "o", at(21, 2))],
                  [stop("b", "o", at(21, 3)), start("c", "o", at(21, 0, 30), guid="slow")]):
        spark.createDataFrame(batch, EVENT_SCHEMA).write.mode("append").parquet(table)
        flagged.append([(r["guid"], r["late_seconds"]) for r in jobs.stream_late_events(spark, folder).collect()])
    assert flagged == [[], [], [("slow", 5400.0)]]


def test_nothing_is_late_before_anything_was_seen(spark):
    batch = spark.createDataFrame([start("a", "o", at(20, 1))], EVENT_SCHEMA)
    assert late.flag_late(batch, None, timedelta(0)).count() == 0


def test_reconciliation_of_an_app_that_ran_half_of_the_day(spark):
    # Started the day before with 1 GB, stopped at noon: 12 GB-hours, also on the bill.
    p = plan(spark, [start("a", "o", at(20, 12)), stop("a", "o", at(21, 12)), start("new", "o", at(21, 6))], [("o", "Org")])
    steps = allocation_intervals(p.events)
    rows = reconciliation.billing_reconciliation(single(p.app_mb_seconds), steps, ONE_DAY).collect()
    assert [tuple(r) for r in rows] == [("a", Decimal("12.00"), Decimal("12.00"), Decimal("0.00"))]


def test_family_report_adds_up_to_the_usage_of_billed_orgs(spark, small_dir):
    families = jobs.family_usage_report(spark, small_dir)
    per_app = jobs.app_mb_seconds(spark, small_dir).join(
        Tables(spark, small_dir).organizations.where("lower(name) <> 'paas'").select(F.col("guid").alias("org_guid")).distinct(), "org_guid"
    )
    total = per_app.agg(F.sum("mb_seconds")).first()[0] / 3686400
    found = families.agg(F.sum("total_gb_hours"), F.count("*")).first()
    assert abs(found[0] - total) <= Decimal("0.02") * found[1]
