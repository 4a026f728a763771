"""Pruned logs, corrections of issued bills, partial sources, and bills from dump files."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from builders import DAY_END, at, plan, start, stop
from gbhours import jobs
from gbhours.operators.retention import with_keep_reason
from gbhours.operators.window import DEFAULT_WINDOW, BillingWindows
from gbhours.plans.billing import BillingPlan
from gbhours.plans.corrections import report_corrections
from gbhours.session import materialize, output_dir
from gbhours.sources.partial import load_inventory, load_organizations
from gbhours.sources.tables import EVENT_SCHEMA, Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("wins", [DEFAULT_WINDOW, BillingWindows.single(datetime(2026, 2, 20), datetime(2026, 2, 27))])
def test_a_pruned_log_bills_like_the_whole_one(spark, small_dir, wins):
    whole = BillingPlan.from_tables(Tables(spark, small_dir), wins)
    cutoff = DEFAULT_WINDOW.t_start
    kept = materialize(with_keep_reason(whole.events, cutoff).where("reason IS NOT NULL").drop("reason"), "kept")
    assert 0 < kept.count() < whole.events.count()
    assert with_keep_reason(kept, cutoff).where("reason IS NULL").count() == 0
    pruned = BillingPlan(kept, whole.orgs, whole.inventory, wins)
    assert _rows(pruned.usage_ledger) == _rows(whole.usage_ledger)


def test_new_log_and_archive_hold_every_event(spark, small_dir):
    kept = jobs.prune_event_log(spark, small_dir)
    events = Tables(spark, small_dir).events
    parts = spark.read.parquet(kept.inputFiles()[0].split("/part=")[0])
    assert _rows(parts.select(events.columns)) == _rows(events)
    assert parts.where("part = 'log'").count() == kept.count()


def test_corrections_for_an_event_that_arrived_late(spark):
    # The stop at noon arrived a day after the bill; its other delivery came later still.
    p = plan(spark, [start("a", "o", at(21, 0), guid="on"), stop("a", "o", at(21, 12), guid="off"),
                     start("b", "o", at(21, 0), guid="b")], [("o", "Org")])
    arrived = [("on", at(21, 1)), ("on", at(21, 2)), ("b", DAY_END), ("off", at(23)), ("off", at(24))]
    deliveries = spark.createDataFrame(arrived, "event_guid string, arrived_at timestamp_ntz")
    found = report_corrections(p, deliveries, DAY_END).collect()
    assert [tuple(r) for r in found] == [("Org", "test space", "0.5GB-1GB", Decimal("48.00"), Decimal("36.00"), Decimal("-12.00"))]
    assert report_corrections(p, deliveries, at(23)).count() == 0


def test_omitted_columns_take_defaults_and_given_nulls_stay(spark):
    now = datetime(2026, 4, 1)
    full = spark.createDataFrame([("a", now, " A ", None, None)], "guid string, created_at timestamp_ntz, name string, billing_enabled boolean, status string")
    partial = spark.createDataFrame([("b", "B"), ("b", "B")], "guid string, name string")
    rows = load_organizations([full, partial], now).select("guid", "created_at", "name", "billing_enabled", "status")
    assert _rows(rows) == [("a", now, " A ", None, None), ("b", now, "B", False, "active"), ("b", now, "B", False, "active")]
    with pytest.raises(ValueError, match="name"):
        load_organizations([partial.drop("name")])
    with pytest.raises(ValueError, match="state"):
        load_inventory([partial])


def test_dump_files_bill_like_the_tables_they_came_from(spark, small_dir):
    jobs.extract_environment_dumps(spark, small_dir, "east").count()
    folder = output_dir(spark, "dumps", "east")
    assert _rows(jobs.report_from_dump_files(spark, folder, "_east")) == _rows(jobs.usage_report(spark, small_dir))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.report_from_dump_files(spark, folder, "_west")


def test_only_events_that_may_decide_an_opening_are_shuffled(spark):
    rows = [start(f"app-{k % 50}", "o", at(1 + k // 50)) for k in range(1000)]
    kept = with_keep_reason(spark.createDataFrame(rows, EVENT_SCHEMA), at(20))
    assert kept.groupBy("reason").count().orderBy("reason").collect() == [(None, 900), ("opening", 50), ("recent", 50)]
    # The older events reach the result through one broadcast filter each; one branch alone meets the deciding times.
    plan_text = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan_text.count("Join LeftOuter") == 3 and plan_text.count("rightHint=(strategy=broadcast)") == 2
