"""The billing stages against an evaluator that walks one app's events at a time, and the report built on them."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime

import duckdb
import pandas as pd
import pytest

from frames import assert_same_rows, spark_rows
from gbhours import jobs

OPEN, END = datetime(2026, 2, 15), datetime(2026, 3, 15)
BILLABLE = ("STARTED", "STOPPED")
COLUMNS = "created_at app_guid org_guid space_name state memory_in_mb_per_instance instance_count dt tier".split()


def _app_rows(app: str, events: list[dict]) -> set[tuple]:
    """Ledger rows of one app that has events: what changed in the window, and what it opened with."""
    def row(event, at, side, seconds, sign=1, state=None, raw=False):
        own = event[f"{side}state"]
        count = event[f"{side}instance_count"]
        if own == "STOPPED" and not raw:
            count = 0
        return (at, app, event["org_guid"], event["space_name"], state or own, event[f"{side}memory_in_mb_per_instance"],
                None if count is None else sign * count, seconds)

    whole = int((END - OPEN).total_seconds())
    inside = [e for e in events if OPEN <= e["created_at"] < END and e["state"] in BILLABLE and e["previous_state"] in BILLABLE]
    rows = set()
    for event in inside:
        left = math.floor((END - event["created_at"]).total_seconds())
        rows |= {row(event, event["created_at"], "previous_", left, -1), row(event, event["created_at"], "", left)}
    if inside:
        start = min(e["created_at"] for e in inside)
        return rows | {row(e, OPEN, "previous_", whole) for e in inside if e["created_at"] == start}
    for side, side_events, pick in (
        ("previous_", [e for e in events if e["created_at"] > END and e["previous_state"] in BILLABLE], min),
        ("", [e for e in events if e["created_at"] < OPEN and e["state"] in BILLABLE], max),
    ):
        if side_events:
            at = pick(e["created_at"] for e in side_events)
            running = {row(e, OPEN, side, whole, raw=True) for e in side_events if e["created_at"] == at and e[f"{side}state"] == "STARTED"}
            if running:
                return running
    return set()


def _ledger(folder: str, inventory: list) -> list[tuple]:
    table = duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/app_usage_events.parquet')")
    names = [d[0] for d in table.description]
    apps = defaultdict(list)
    for values in table.fetchall():
        event = dict(zip(names, values, strict=True))
        apps[event["app_guid"]].append(event)
    rows = set().union(*(_app_rows(app, events) for app, events in apps.items()))
    for p in inventory:
        if p.app_guid not in apps and p.state == "STARTED" and (p.instances or 0) > 0 and (p.updated_at or p.created_at) < OPEN:
            rows.add((OPEN, p.app_guid, p.org_guid, p.space_name, "STARTED", p.memory, p.instances, int((END - OPEN).total_seconds())))

    def tier(memory):
        sizes = ((512, "0GB-0.5GB"), (1024, "0.5GB-1GB"), (2048, "1GB-2GB"))
        return next((name for most, name in sizes if memory is not None and memory <= most), "2GB+")

    return [(*r, tier(r[5])) for r in rows]


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    total = jobs.app_mb_seconds(spark, small_dir).agg({"mb_seconds": "sum"}).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert jobs.app_mb_seconds(spark, small_dir).agg({"mb_seconds": "sum"}).first()[0] == total
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hours_in_a_session_whose_clocks_skip_one(spark):
    from gbhours.operators.activity import hourly_event_volume

    event = (datetime(2026, 3, 8, 2, 30, 5, 7), "STARTED")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        volume = hourly_event_volume(spark.createDataFrame([event], "created_at timestamp_ntz, state string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in volume] == [(datetime(2026, 3, 8, 2), "STARTED", 1)]


def test_a_long_chain_of_packages_is_one_family(spark):
    from gbhours.operators.families import package_families

    rows = [(f"app{k:04}", f"package{k + d}") for k in range(500) for d in (0, 1)] + [("other", None)]
    found = package_families(spark.createDataFrame(rows, "app_guid string, package_guid string")).collect()
    assert {(r.family, r.family_size) for r in found} == {("app0000", 500), ("other", 1)}
