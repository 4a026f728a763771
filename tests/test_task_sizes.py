"""What a single task holds stays a small part of the input, also with one busy app or many windows."""

from __future__ import annotations

import re
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import at, event, plan, process, start, stop
from gbhours import jobs
from gbhours.operators import activity, opening
from gbhours.operators.window import BillingWindows
from gbhours.sources.tables import EVENT_SCHEMA, INVENTORY_SCHEMA

MONTH = BillingWindows.daily(date(2017, 10, 1), date(2017, 10, 31))


def tasks_of(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_openings_of_many_windows_are_dealt_to_many_tasks(spark):
    events = spark.createDataFrame([start(f"app-{k}", "o", at(1, 1)) for k in range(60)], EVENT_SCHEMA)
    openings = opening.event_openings(events, MONTH)
    assert openings.count() == 60 * 30  # one from the app's first event, then one for each day after it
    assert tasks_of(openings) > 1


def test_equal_processes_open_each_window_once(spark):
    rows = [process("quiet", "o", at(day), None, "STARTED", 2, 512) for day in (5, 9)]
    inventory = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    openings = opening.inventory_openings(inventory, spark.createDataFrame([], EVENT_SCHEMA), MONTH)
    assert sorted(row.w for row in openings.collect()) == list(range(5, 30))


def test_twin_events_meet_without_their_descriptions(spark):
    def named(buildpack, package, **kw):
        row = dict(zip(EVENT_SCHEMA.fieldNames(), event("a", "o", at(3), None, ("STARTED", 1, 512), **kw)))
        return tuple((row | {"buildpack_name": buildpack, "package_state": package}).values())

    values = [(None, "-"), ("-", None), ("", None), (None, ""), ("1:x", ""), ("", "1:x"), ("ab", "c"), ("a", "bc")]
    rows = [named(*pair, guid=f"g{k}") for k, pair in enumerate(values)] + [named("ab", "c", guid="g60")]
    twins = activity.twin_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert [(row.first_guid, row.copies) for row in twins.collect()] == [("g6", 2)]
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", twins._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("buildpack_name" in found for found in keys)


def test_a_longer_log_is_billed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(opening, "EVENTS_PER_TASK", 20)
    events = [start(f"app-{k}", f"o{k % 40}", at(1, 1)) for k in range(600)]
    billed = plan(spark, events, [(f"o{k}", f"Org {k}") for k in range(40)], wins=MONTH)
    assert billed.tasks == 30 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows in (billed.usage_ledger, billed.app_mb_seconds, billed.usage_report):
        assert tasks_of(rows) > 8


def test_a_few_long_windows_are_billed_in_small_tasks_too(spark, monkeypatch):
    monkeypatch.setattr(opening, "EVENTS_PER_TASK", 20)
    events = [start("busy", "o", at(1 + k % 28, k % 24, k // 24)) for k in range(600)]
    billed = plan(spark, events, [("o", "Org")], wins=BillingWindows.monthly(datetime(2017, 11, 1), 2))
    assert billed.tasks == 30
    deltas = billed.signed_deltas
    steps = deltas._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < steps.index("Generate") < steps.index("RepartitionByExpression")  # dealt as one row for each event
    assert tasks_of(deltas) > 8 and tasks_of(billed.usage_ledger) > 1  # the busy app's weeks


def test_events_are_dealt_before_their_sides_are_told_apart(spark):
    events = [start("a", "o", at(1, k)) for k in range(5)]
    deltas = plan(spark, events, [("o", "Org")], wins=MONTH).signed_deltas
    steps = deltas._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < steps.index("Generate") < steps.index("RepartitionByExpression")  # the first step stands last
    assert deltas.count() == 10


def test_parts_of_the_audit_are_counted_in_stages_of_their_own(spark, small_dir):
    found = jobs.edge_case_audit_frame(spark, small_dir)
    text = found._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("RebalancePartitions") == 8
