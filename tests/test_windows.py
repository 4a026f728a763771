"""Billing windows: resolution, many windows in one plan, and additivity of usage."""

from __future__ import annotations

from bisect import bisect_right
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from builders import at, event, plan, start, stop
from gbhours import jobs
from gbhours.operators.window import BillingWindows, Length


def test_default_window_is_the_month_ending_on_the_15th():
    wins = BillingWindows.resolve(now=datetime(2026, 3, 3, 10))
    assert (wins.t_start, wins.t_end, wins.interval_seconds(0)) == (datetime(2026, 2, 15), datetime(2026, 3, 15), 2419200)


def test_default_end_can_lie_ahead_of_now():
    assert BillingWindows.resolve(now=datetime(2026, 3, 20)).t_end == datetime(2026, 3, 15)
    assert BillingWindows.resolve(now=datetime(2026, 4, 2)).t_end == datetime(2026, 4, 15)


def test_calendar_month_arithmetic_clamps_the_day():
    wins = BillingWindows.resolve(end=datetime(2026, 3, 31))
    assert wins.t_start == datetime(2026, 2, 28)
    wins = BillingWindows.resolve(end=datetime(2026, 3, 15), length=Length(months=0, days=2, seconds=30))
    assert wins.t_start == datetime(2026, 3, 12, 23, 59, 30)


def test_monthly_and_daily_windows():
    assert BillingWindows.monthly(datetime(2026, 3, 15), 2).bounds == (
        datetime(2026, 1, 15),
        datetime(2026, 2, 15),
        datetime(2026, 3, 15),
    )
    assert BillingWindows.daily(date(2026, 2, 27), date(2026, 3, 2)).count == 3


def _usage_by_window(p):
    rows = p.app_mb_seconds.groupBy("w").agg(F.sum("mb_seconds").alias("mb")).collect()
    return {r["w"]: int(r["mb"]) for r in rows}


def test_many_windows_in_one_plan_equal_each_window_alone(spark):
    ev = [
        start("x", "o", at(20, 6)),
        event("x", "o", at(21, 9), ("STARTED", 1, 1024), ("STARTED", 2, 512)),
        stop("x", "o", at(22, 18), count=2, mem=512),
        start("y", "o", at(23, 1)),
        stop("z", "o", at(24, 12)),
    ]
    orgs = [("o", "Org")]
    many = BillingWindows.daily(date(2017, 10, 19), date(2017, 10, 25))
    together = _usage_by_window(plan(spark, ev, orgs, wins=many))
    for w in range(many.count):
        alone = BillingWindows.single(many.bounds[w], many.bounds[w + 1])
        assert together.get(w, 0) == _usage_by_window(plan(spark, ev, orgs, wins=alone)).get(0, 0), w


def test_adjacent_windows_add_up_on_a_gap_free_log(spark):
    # One app, every change recorded with its true previous allocation, off the window edges.
    ev = [
        start("x", "o", at(20, 6, 0, 1)),
        event("x", "o", at(21, 9, 30, 7), ("STARTED", 1, 1024), ("STARTED", 3, 2048)),
        stop("x", "o", at(22, 18, 5, 3), count=3, mem=2048),
        start("x", "o", at(23, 2, 0, 11), count=2, mem=256),
    ]
    orgs = [("o", "Org")]
    halves = _usage_by_window(plan(spark, ev, orgs, wins=BillingWindows((at(20), at(22), at(24)))))
    whole = _usage_by_window(plan(spark, ev, orgs, wins=BillingWindows((at(20), at(24)))))
    assert halves[0] + halves[1] == whole[0]
    direct = 1024 * ((86400 + 9 * 3600 + 30 * 60 + 7) - (6 * 3600 + 1))
    assert halves[0] == direct + 3 * 2048 * (86400 * 2 - (86400 + 9 * 3600 + 30 * 60 + 7))


def test_daily_report_job_matches_single_day_jobs(spark, small_dir):
    daily = jobs.daily_org_usage(spark, small_dir, date(2026, 2, 15), date(2026, 2, 18))
    got = sorted((r["day"], r["org_name"], r["space_name"], r["total_gb_hours"]) for r in daily.collect())
    expected = []
    for d in (15, 16, 17):
        wins = BillingWindows.single(datetime(2026, 2, d), datetime(2026, 2, d + 1))
        for r in jobs.usage_report(spark, small_dir, wins).collect():
            expected.append((date(2026, 2, d), r["org_name"], r["space_name"], r["total_gb_hours"]))
    assert got == sorted(expected)


def test_buckets_of_few_and_many_windows(spark):
    first = datetime(2026, 1, 1)
    for count in (1, 2, 5, 31, 32, 63, 64, 200):
        wins = BillingWindows(tuple(first + timedelta(hours=7 * k) for k in range(count + 1)))
        times = [t + timedelta(microseconds=d) for t in wins.bounds for d in (-1, 0, 1)]
        rows = spark.createDataFrame([(t,) for t in [*times, None]], "ts timestamp_ntz")
        found = {r.ts: r.b for r in rows.select("ts", wins.bucket(F.col("ts")).alias("b")).collect()}
        assert found == {t: bisect_right(wins.bounds, t) - 1 for t in times} | {None: None}
