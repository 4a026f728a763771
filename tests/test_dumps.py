"""Text dumps: exact round trips, strict parsing, and all-or-nothing loads."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from pyspark.sql import types as T
from gbhours.sources import loader
from gbhours.sources.tables import EVENT_COLUMNS


def _event(guid, name, ts=datetime(2026, 1, 2, 3, 4, 5, 120000)):
    row = {c: None for c in EVENT_COLUMNS}
    row.update(
        guid=guid, created_at=ts, instance_count=2, memory_in_mb_per_instance=512, state="STARTED",
        app_guid="app", app_name=name, space_guid="s", space_name="space", org_guid="o",
    )
    return tuple(row[c] for c in EVENT_COLUMNS)


# Made-up names covering every character the dump format must carry.
AWKWARD = ["", "\\N", "tab\there", "new\nline", "back\\slash", 'quo"te', "carriage\rreturn", "  padded  ", "ünï çødé"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_rejected_load_changes_nothing_and_good_load_replaces_all(spark):
    target = tempfile.mkdtemp(prefix="gbhours-load-")
    ok_event = "\t".join(["g1", "2026-01-01 00:00:00", "1", "512", "STARTED", "a", "n", "s", "sn", "o"] + ["\\N"] * 13)
    org = "\t".join(["o", "2020-01-01 00:00:00", "\\N", "Org", "t", "\\N", "active", "\\N"])
    inv = "\t".join(["a", "n", "2020-01-01 00:00:00", "\\N", "s", "sn", "o", "512", "1", "STARTED"])
    good = _lines(
        spark,
        [("app_usage_events_e1.csv", 1, ok_event), ("organizations_e1.csv", 1, org), ("existing_apps_e1.csv", 1, inv)],
    )
    first = loader.load_environments(spark, good, target)
    assert {r["status"] for r in first.summary.collect()} == {"replaced"}
    assert loader.read_loaded(spark, target, "app_usage_events").count() == 1
    version = loader.current_version(spark, target)

    bad = good.unionByName(_lines(spark, [("organizations_e2.csv", 1, "too\tfew")]))
    second = loader.load_environments(spark, bad, target)
    summary = {r["table_name"]: r for r in second.summary.collect()}
    assert {r["status"] for r in summary.values()} == {"rejected"}
    assert summary["organizations"]["violations"] == 1 and summary["organizations"]["loaded"] == 0
    assert loader.current_version(spark, target) == version
    assert loader.read_loaded(spark, target, "organizations").count() == 1
