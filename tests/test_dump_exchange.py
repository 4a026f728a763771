"""Dumps exchanged in ASCII come back unchanged, and dumps with faults are loaded as far as they go."""

from __future__ import annotations

from collections import Counter

import pytest

from gbhours import jobs
from gbhours.sources import loader


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ascii_dumps_come_back_unchanged(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = jobs.ascii_dumps(spark, folder).collect()
    assert all(r.line.isascii() and (r.line == r.read_back) == r.read_back.isascii() for r in rows)
    expected = Counter(map(tuple, jobs.extract_environment_dumps(spark, folder).collect()))
    assert Counter((r.file, r.read_back) for r in rows) == expected


def test_copies_and_conflicts(spark, tmp_path):
    def line(guid, name):  # made-up organizations
        return "\t".join([guid, "2026-01-01 00:00:00", "\\N", name, "t", "1", "active", "\\N"])

    rows = [("organizations_b.csv", 1, line("1", "x")), ("organizations_a.csv", 2, line("1", "\\x78")), ("organizations_a.csv", 1, line("2", "y")),
            ("organizations_b.csv", 2, line("2", "z")), ("organizations_b.csv", 3, line("3", "\\xff")), ("notes.csv", 1, "")]
    lines = spark.createDataFrame([*rows, rows[0]], "source_file string, line_no bigint, line string")
    found = {tuple(r) for r in loader.salvage_environments(spark, lines, str(tmp_path)).collect()}
    outcomes = ["copy", "loaded", "conflict", "conflict", "bad", "bad"]
    assert found == {(*row[:2], outcome) for row, outcome in zip(rows, outcomes)}
    assert [r.name for r in loader.read_loaded(spark, str(tmp_path), "organizations").collect()] == ["x"]
