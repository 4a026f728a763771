"""The billing rules on hand-made event logs for the one-day window [2017-10-21, 2017-10-22)."""

from __future__ import annotations

from builders import at, event, process, report_lines, start, stop

T = ("t-org", "Test Org")
A = ("a-org", "Another Test Org")
ORGS = [T, A]
HEADER = "App,Space Name,Total GB Hours,0GB <= x <= 0.5GB,0.5GB < x <= 1GB,1GB < x <= 2GB,2GB < x"


def test_header(spark):
    from gbhours.operators.report import REPORT_HEADER

    assert ",".join(REPORT_HEADER) == HEADER


def test_single_start_at_noon(spark):
    ev = [start("x", "t-org", at(21, 12), mem=512)]
    assert report_lines(spark, ev, ORGS) == ["Test Org,test space,6.00,6.00,0,0,0"]


def test_resize_moves_usage_between_tiers(spark):
    ev = [
        start("x", "t-org", at(21, 6), mem=512),
        event("x", "t-org", at(21, 12), ("STARTED", 1, 512), ("STARTED", 2, 1024)),
    ]
    assert report_lines(spark, ev, ORGS) == ["Test Org,test space,27.00,3.00,24.00,0,0"]


def _walls(app, org):
    return [
        start(app, org, at(20, 18), mem=512),
        event(app, org, at(21, 12), ("STARTED", 1, 512), ("STARTED", 2, 1024)),
        event(app, org, at(21, 14), ("STARTED", 2, 1024), ("STOPPED", 2, 1024)),
        event(app, org, at(21, 18), ("STOPPED", 2, 1024), ("STARTED", 1, 2048)),
        event(app, org, at(21, 19), ("STARTED", 1, 2048), ("STOPPED", 1, 2048)),
        event(app, org, at(21, 20), ("STOPPED", 1, 2048), ("STARTED", 1, 3072)),
    ]


def test_events_across_window_walls_in_all_tiers(spark):
    assert report_lines(spark, _walls("x", "t-org"), ORGS) == ["Test Org,test space,24.00,6.00,4.00,2.00,12.00"]


def test_two_orgs_and_staging_events(spark):
    staging = [
        event("x", "a-org", at(20, 17, 55), ("STOPPED", 1, 512), ("STAGING_STARTED", 1, 512)),
        event("x", "a-org", at(20, 17, 59), ("STAGING_STARTED", 1, 512), ("STAGING_STOPPED", 1, 512)),
        event("x", "a-org", at(20, 18), ("STAGED", 1, 512), ("BUILDPACK_SET", 1, 512)),
        start("x", "a-org", at(20, 18), mem=512),
    ]
    y = [e for e in _walls("y", "a-org")[1:]]
    ev = _walls("x", "t-org") + staging + y
    assert report_lines(spark, ev, ORGS) == [
        "Another Test Org,test space,24.00,6.00,4.00,2.00,12.00",
        "Test Org,test space,24.00,6.00,4.00,2.00,12.00",
    ]


def test_apps_without_events_in_the_window(spark):
    ev = [
        start("a", "t-org", at(20, 12)),
        stop("a", "t-org", at(20, 18)),
        start("b", "t-org", at(21, 12)),
        stop("b", "t-org", at(21, 18)),
        start("c", "t-org", at(22, 12)),
        stop("c", "t-org", at(22, 18)),
        start("d", "t-org", at(20, 12)),
        start("e", "t-org", at(21, 12)),
        start("f", "t-org", at(22, 12)),
        start("g", "t-org", at(20, 12)),
        stop("g", "t-org", at(22, 18)),
    ]
    inv = [
        process("d_uid", "t-org", at(21, 12), None, "STARTED", 1, 1024),
        process("e_uid", "t-org", at(22, 12), None, "STARTED", 1, 1024),
        process("f_uid", "t-org", at(23, 12), None, "STARTED", 1, 1024),
        process("h_uid", "t-org", at(10, 12), at(18, 12), "STARTED", 1, 1024),
        process("i_uid", "t-org", at(9, 12), at(23, 12), "STARTED", 1, 1024),
    ]
    assert report_lines(spark, ev, ORGS, inv) == ["Test Org,test space,90.00,0,90.00,0,0"]


# ---- edge semantics that are reproduced on purpose ----------------------------------


def total(lines):
    return [line.split(",")[2] for line in lines]


def test_event_exactly_at_window_end_is_neither_in_nor_after(spark):
    assert report_lines(spark, [stop("x", "t-org", at(22))], ORGS) == []
    ev = [start("x", "t-org", at(22)), stop("x", "t-org", at(22, 6))]
    assert total(report_lines(spark, ev, ORGS)) == ["24.00"]


def test_tied_first_events_each_open_an_allocation(spark):
    ev = [
        event("x", "t-org", at(21, 12), ("STARTED", 1, 1024), ("STARTED", 2, 1024)),
        event("x", "t-org", at(21, 12), ("STARTED", 2, 1024), ("STARTED", 3, 1024)),
    ]
    assert total(report_lines(spark, ev, ORGS)) == ["96.00"]


def test_twin_events_and_twin_processes_collapse(spark):
    ev = [start("x", "t-org", at(21, 12)), start("x", "t-org", at(21, 12))]
    assert total(report_lines(spark, ev, ORGS)) == ["12.00"]
    inv = [process("x", "t-org", at(10), None, "STARTED", 1, 1024)] * 2
    assert total(report_lines(spark, [], ORGS, inv)) == ["24.00"]


def test_unchanged_event_at_window_start_nets_to_zero(spark):
    ev = [event("x", "t-org", at(21), ("STARTED", 1, 1024), ("STARTED", 1, 1024))]
    assert total(report_lines(spark, ev, ORGS)) == ["0.00"]


def test_start_without_previous_values_is_dropped(spark):
    ev = [event("x", "t-org", at(21, 12), None, ("STARTED", 1, 1024))]
    assert report_lines(spark, ev, ORGS) == []


def test_prior_start_bills_when_next_event_says_stopped(spark):
    ev = [start("x", "t-org", at(20, 12)), start("x", "t-org", at(22, 12))]
    assert total(report_lines(spark, ev, ORGS)) == ["24.00"]


def test_any_event_blocks_the_inventory_opening(spark):
    ev = [event("x", "t-org", at(20, 12), ("STAGED", 1, 1024), ("BUILDPACK_SET", 1, 1024))]
    inv = [process("x", "t-org", at(10), None, "STARTED", 1, 1024)]
    assert report_lines(spark, ev, ORGS, inv) == []


def test_null_memory_gives_a_null_total(spark):
    inv = [process("x", "t-org", at(10), None, "STARTED", 1, None)]
    assert report_lines(spark, [], ORGS, inv) == ["Test Org,test space,,0,0,0,0"]


def test_space_rename_splits_usage(spark):
    ev = [start("x", "t-org", at(21, 6), space="s1"), stop("x", "t-org", at(21, 18), space="s2")]
    assert report_lines(spark, ev, ORGS) == ["Test Org,s1,18.00,0,18.00,0,0", "Test Org,s2,-6.00,0,-6.00,0,0"]


def test_total_adds_rounded_tiers(spark):
    ev = [start("x", "t-org", at(21, 23, 59, 24), mem=512), start("y", "t-org", at(21, 23, 59, 42))]
    assert report_lines(spark, ev, ORGS) == ["Test Org,test space,0.02,0.01,0.01,0,0"]


def test_org_names_merge_ignoring_case_and_platform_org_is_excluded(spark):
    orgs = [("o1", "Acme"), ("o2", "ACME"), ("o3", "PaaS")]
    ev = [
        start("a", "o1", at(21, 12)),
        start("b", "o2", at(21, 12)),
        start("c", "o3", at(21, 12)),
        start("d", "nowhere", at(21, 12)),
    ]
    assert report_lines(spark, ev, orgs) == ["ACME,test space,24.00,0,24.00,0,0"]


def test_staging_after_stop_is_ignored(spark):
    ev = [
        start("x", "t-org", at(21, 12)),
        event("x", "t-org", at(21, 13), ("STOPPED", 1, 1024), ("STAGING_STARTED", 1, 1024)),
    ]
    assert total(report_lines(spark, ev, ORGS)) == ["12.00"]


def test_next_event_alone_bills_the_window(spark):
    assert total(report_lines(spark, [stop("x", "t-org", at(22, 6))], ORGS)) == ["24.00"]


def test_seconds_are_rounded_down(spark):
    ev = [start("x", "t-org", at(21, 23, 0, 0.5), count=100)]
    assert total(report_lines(spark, ev, ORGS)) == ["99.97"]


def test_text_fields_are_quoted_only_when_needed(spark):
    # Made-up org and space names with a comma, a quote and padding.
    orgs = [("o1", 'Quote "Q", Inc'), ("o2", " padded ")]
    ev = [start("a", "o1", at(21, 12), space="a,b"), start("b", "o2", at(21, 12), space="plain")]
    assert report_lines(spark, ev, orgs) == [
        ' padded ,plain,12.00,0,12.00,0,0',
        '"Quote ""Q"", Inc","a,b",12.00,0,12.00,0,0',
    ]
