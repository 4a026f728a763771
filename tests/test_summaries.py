"""Approximate summaries, package families and forecasts, checked against exact or brute-force answers."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pandas as pd
import pytest

from gbhours import jobs
from gbhours.plans import trends
from gbhours.sources.tables import Tables


def _events(folder):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/app_usage_events.parquet')").df()


def test_distinct_apps_within_five_percent(spark, small_dir):
    exact = _events(small_dir)
    exact["month"] = exact["created_at"].dt.to_period("M").dt.start_time.dt.date
    truth = exact.groupby(["org_guid", "month"])["app_guid"].nunique()
    got = {(r["org_guid"], r["month"]): r["apps_estimate"] for r in jobs.approx_distinct_apps(spark, small_dir).collect()}
    assert set(got) == set(truth.index)
    for key, n in truth.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_memory_percentiles_are_close_ranks(spark, small_dir):
    ev = _events(small_dir)
    for r in jobs.approx_memory_percentiles(spark, small_dir).collect():
        mem = ev.loc[ev["state"] == r["state"], "memory_in_mb_per_instance"]
        n = len(mem)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in set(mem)
            assert (mem < v).sum() <= (p + 0.01) * n
            assert (mem <= v).sum() >= (p - 0.01) * n


def test_heavy_apps_include_every_app_above_one_percent(spark, small_dir):
    ev = _events(small_dir)
    share = ev.groupby("app_guid").size() / len(ev)
    got = {r["app_guid"]: r["share"] for r in jobs.approx_heavy_apps(spark, small_dir).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    assert all(share[a] >= 0.009 and abs(s - share[a]) <= 0.001 for a, s in got.items())


def test_families_match_union_find(spark, odd_dir):
    ev = _events(odd_dir)
    parent = {a: a for a in ev["app_guid"].unique()}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_pkg = defaultdict(list)
    for app, pkg in ev[["app_guid", "package_guid"]].dropna().itertuples(index=False):
        by_pkg[pkg].append(app)
    for apps in by_pkg.values():
        for other in apps[1:]:
            ra, rb = find(apps[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    expected = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r["app_guid"]: (r["family"], r["family_size"]) for r in jobs.package_families(spark, odd_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_forecast_beats_last_week(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    t = Tables(spark, folder)
    inv = jobs.build_inventory(spark, folder)
    totals = trends.daily_org_totals(trends.daily_plan(t.events, t.organizations, inv)).toPandas()
    pred = jobs.forecast_org_usage(spark, folder).toPandas()
    actual = totals.set_index(["org_name", "day"])["gb_hours"]
    if pred.empty:
        return
    err, base = [], []
    for r in pred.itertuples(index=False):
        truth = actual.get((r.org_name, r.day), 0.0)
        err.append(abs(r.predicted_gb_hours - truth))
        base.append(abs(actual.get((r.org_name, r.day - pd.Timedelta(days=7)), 0.0) - truth))
    assert sum(err) / len(err) <= sum(base) / len(base)
