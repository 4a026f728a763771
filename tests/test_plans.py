"""Physical plans: bounds reach the scan, no Python on the billing path, no pairwise joins."""

from __future__ import annotations

from gbhours import jobs


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pushes_window_bounds(spark, small_dir):
    text = _plan_text(jobs.space_totals(spark, small_dir))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    explained = _plan_text(jobs.window_events(spark, small_dir))
    assert "GreaterThanOrEqual(created_at,2026-02-15T00:00)" in explained
    assert "LessThan(created_at,2026-03-15T00:00)" in explained


def test_openings_limit_rows_before_the_shuffle(spark, small_dir):
    text = _plan_text(jobs.opening_prior_event(spark, small_dir))
    assert "WindowGroupLimit" in text
