"""A complete report run: checks, stored stages, the CSV file and a preview.

``run_report`` is what an operator runs each billing period:

1. the loaded event and organization tables are checked; any missing
   required value or repeated guid stops the run;
2. every stage of the plan is stored under its name and registered as a
   view, so the stages and the report can be queried in SQL; a rerun
   replaces them all;
3. the report is written as one CSV file with the report headers;
4. the window and a ten-row per-app preview are printed.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.operators import audit
from gbhours.operators import ledger as ledger_ops
from gbhours.operators import report as report_ops
from gbhours.operators.window import report_window
from gbhours.plans.billing import STAGE_NAMES, BillingPlan
from gbhours.sources.versioned import _conf, _jvm, _path


class LoadedTablesInvalid(RuntimeError):
    """The loaded tables have missing required values or repeated guids."""


def check_loaded_tables(events: DataFrame, orgs: DataFrame) -> None:
    problems = audit.loaded_table_violations(events, orgs).collect()
    if problems:
        listed = "; ".join(f"{r['table_name']}.{r['column_name']}: {r['problem']} x{r['count']}" for r in problems)
        raise LoadedTablesInvalid(f"the loaded tables cannot be reported on: {listed}")


def store_stages(plan: BillingPlan, folder: str) -> DataFrame:
    """Store every stage under ``<folder>/<stage>`` and register a view per stage; returns row counts.

    Each stage is written once and later stages read the stored rows, so
    the run computes every stage once.  Stored tables keep the window
    index ``w``; the views show the stage's own columns.
    """
    spark = plan.events.sparkSession
    counts = []

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        stored.drop("w", "name_key").createOrReplaceTempView(name)
        return stored

    def keep(attr: str, df: DataFrame) -> None:
        plan.__dict__[attr] = df

    keep("window_events", store("window_events", plan.window_events))
    keep("signed_deltas", store("signed_deltas", plan.signed_deltas))
    keep("event_openings", store("_event_openings", plan.event_openings))
    keep("inventory_openings", store("opening_inventory", plan.inventory_openings.drop("rule")).withColumn(
        "rule", F.lit("inventory")
    ))
    for rule in ("first_event", "next_event", "prior_event"):
        store(f"opening_{rule}", plan.openings(rule))
    keep("usage_ledger", store("usage_ledger", plan.usage_ledger))
    keep("app_mb_seconds", store("app_mb_seconds", plan.app_mb_seconds))
    keep("app_gb_hours", store("app_gb_hours", plan.app_gb_hours))
    keep("tier_usage", store("tier_usage", plan.tier_usage))
    keep("report_wide", store("_report_wide", plan.report_wide))
    store("usage_report", report_ops.sort_report(plan.usage_report).drop("name_key"))
    store("report_window", report_window(plan.events, plan.wins))
    for name in STAGE_NAMES:
        counts.append((name, spark.table(name).count()))
    return spark.createDataFrame(counts, "stage string, row_count bigint")


def write_single_text_file(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column, in ``line_no`` order, as one text file at ``path`` (replacing it)."""
    spark = lines.sparkSession
    tmp = f"{path}.parts-{uuid.uuid4().hex}"
    lines.orderBy("line_no").coalesce(1).select("line").write.text(tmp)
    jvm = _jvm(spark)
    tmp_path = _path(spark, tmp)
    fs = tmp_path.getFileSystem(_conf(spark))
    part = [s.getPath() for s in fs.listStatus(tmp_path) if s.getPath().getName().startswith("part-")][0]
    final = _path(spark, path)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), _conf(spark))
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(part, final, opts)
    # The temporary folder was made by this call and now holds only markers.
    fs.delete(tmp_path, True)


def log_line(line: str) -> None:
    print(line, file=sys.stderr)


def issue_report(plan: BillingPlan, path: str, show: Callable[[str], None] = log_line) -> None:
    """Write the report as one CSV file at ``path`` (replacing it) and show the window and a per-app preview."""
    write_single_text_file(report_ops.report_csv_lines(plan.report_wide), path)
    wins = plan.wins
    show(f"window: [{wins.t_start}, {wins.t_end}) ({wins.interval_seconds(0)} s)")
    for row in ledger_ops.preview_usage(plan.app_gb_hours.drop("w")).collect():
        show("  " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()))


def run_report(plan: BillingPlan, out_dir: str, show: Callable[[str], None] = log_line) -> DataFrame:
    """Check, store stages, write ``<out_dir>/report.csv`` and show the window and preview."""
    check_loaded_tables(plan.events, plan.orgs)
    counts = store_stages(plan, f"{out_dir.rstrip('/')}/stages")
    issue_report(plan, f"{out_dir.rstrip('/')}/report.csv", show)
    return counts
