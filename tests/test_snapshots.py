"""Bills from a snapshot and the events since equal bills from the whole log."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from builders import at, start
from frames import assert_same_rows, spark_rows
from gbhours import jobs
from gbhours.operators.window import BillingWindows
from gbhours.plans.billing import BillingPlan
from gbhours.plans.snapshots import EventStore, with_arrival
from gbhours.sources.tables import EVENT_SCHEMA, Tables

DATES = [datetime(2025, 12, 1), datetime(2026, 1, 15), datetime(2026, 2, 15)]
WINDOWS = [BillingWindows.single(datetime(2026, 2, 20), datetime(2026, 3, 1)), BillingWindows((DATES[1], datetime(2026, 2, 1), DATES[2]))]


def test_snapshots_bill_like_the_whole_log(spark, small_dir, tmp_path):
    whole = BillingPlan.from_tables(Tables(spark, small_dir), WINDOWS[0])
    store = EventStore(spark, str(tmp_path), buckets=4)
    part = F.pmod(F.hash("guid"), F.lit(3))
    store.add(whole.events.where(part == 0), "a")
    for date in DATES:
        store.take_snapshot(date)
    for _ in range(2):  # many of these events precede the snapshots; the second time is a repeated load
        store.add(whole.events.where(part == 1), "b")
        store.add(whole.events.where(part == 2), "c")
    assert store.dates() == DATES
    for wins in WINDOWS:
        events = store.events_for(wins)
        expected = BillingPlan(whole.events, whole.orgs, whole.inventory, wins)
        found = BillingPlan(events, whole.orgs, whole.inventory, wins)
        assert_same_rows(spark_rows(found.usage_ledger), spark_rows(expected.usage_ledger), label=str(wins))
        assert events.count() < whole.events.count()
    months = {os.path.basename(os.path.dirname(f)) for f in events.inputFiles() if "/log/" in f}
    assert months == {"bucket=2026-01", "bucket=2026-02", "bucket=2026-03"}  # older ones are not opened


def test_report_from_a_snapshot_is_the_report(spark, small_dir):
    report = spark_rows(jobs.report_from_snapshot(spark, small_dir))
    assert_same_rows(report, spark_rows(jobs.usage_report(spark, small_dir)), ordered=True, label="report")


def test_only_events_with_an_unusual_arrival_are_moved(spark):
    times = {"on-time": at(1), "late": at(2), "never": at(3), "ahead": at(9), "next": at(10), **{f"g{k}": at(1) for k in range(200)}}
    rows = [start("a", "o", time, guid=guid) for guid, time in times.items()] + [start("a", "o", at(9), guid="late")]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    arrivals = [("late", at(7)), ("next", at(10)), ("ahead", at(4)), (None, at(1)), *[(guid, at(d)) for guid in times if guid[0] in "og" for d in (1, 8)]]
    deliveries = spark.createDataFrame(arrivals, "event_guid string, arrived_at timestamp_ntz")
    found = with_arrival(events, deliveries, at(5))
    assert sorted(r.guid for r in found.where("NOT arrived").collect()) == ["late", "late", "never", "next"]
    assert found.where("arrived").count() == len(times) - 3
    # Whole events meet the guids in one branch only, behind a filter that is broadcast.
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("rightHint=(strategy=broadcast)") == 2 and text.count("Join LeftOuter") == 3
