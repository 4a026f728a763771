"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet``.  Windowed jobs
use the default billing window ``[2026-02-15, 2026-03-15)`` unless a
window is passed.  Jobs are lazy unless their purpose is a side effect
(writing a file or table), in which case they say so.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.operators import activity, approx, audit, buildpacks, families, intervals, reconciliation, retention
from gbhours.operators import events as ev_ops
from gbhours.operators import inventory as inv_ops
from gbhours.operators import ledger as ledger_ops
from gbhours.operators import report as report_ops
from gbhours.operators.window import DEFAULT_END, DEFAULT_WINDOW, BillingWindows, report_window as window_counts
from gbhours.plans import corrections, environments, itemized, report_run, trends
from gbhours.plans.daily_sums import DailySums, days_of
from gbhours.plans.snapshots import EventStore, with_arrival
from gbhours.plans.billing import BillingPlan, single, with_window_bounds
from gbhours.session import Scratch, materialize, output_dir
from gbhours.sources import dumps, loader, versioned
from gbhours.sources.guids import GuidRegister
from gbhours.sources.tables import EVENT_DDL, Tables
from gbhours.streaming import ingest, late, revisions, state


def _plan(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> BillingPlan:
    return BillingPlan.from_tables(Tables(spark, folder), wins or DEFAULT_WINDOW)


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inv_ops.build_inventory(t.processes, t.apps, t.spaces, t.organizations)


# ---- the report pipeline, stage by stage -------------------------------------


def report_window(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """The billing window (default: the month ending on 2026-03-15) and the events it covers."""
    wins = wins or BillingWindows.resolve(end=DEFAULT_END)
    return window_counts(Tables(spark, folder).events, wins)


def window_events(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).window_events)


def signed_deltas(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).signed_deltas)


def opening_first_event(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).openings("first_event"))


def opening_next_event(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).openings("next_event"))


def opening_prior_event(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).openings("prior_event"))


def opening_inventory(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).openings("inventory"))


def covered_apps(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).covered_apps)


def boundary_times(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return ev_ops.boundary_times(Tables(spark, folder).events, wins or DEFAULT_WINDOW)


def usage_ledger(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).usage_ledger)


def app_mb_seconds(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).app_mb_seconds)


def app_gb_hours(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return single(_plan(spark, folder, wins).app_gb_hours)


def preview_app_usage(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return ledger_ops.preview_usage(single(_plan(spark, folder, wins).app_gb_hours))


def tier_usage(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    t = _plan(spark, folder, wins).tier_usage
    return t.orderBy("name_key", "space_name", "tier").select("org_name", "space_name", "tier", "total_gb_hours")


def space_totals(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return _plan(spark, folder, wins).space_totals.select("org_name", "space_name", "total_gb_hours")


def usage_report(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """The chargeback report for one window, in report order; refuses tables that fail the load checks.

    Also writes the report as ``report.csv`` to the output folder, replacing
    an earlier one, and logs the window and a preview.
    """
    plan = _plan(spark, folder, wins)
    report_run.check_loaded_tables(plan.events, plan.orgs)
    # Billed once; the file, the preview and the result read the stored usage per app.
    plan.app_mb_seconds = materialize(plan.app_mb_seconds, "app-mb-seconds")
    report_run.issue_report(plan, output_dir(spark, "report.csv"))
    rep = report_ops.sort_report(plan.usage_report)
    return rep.select(*report_ops.REPORT_COLUMNS)


def report_csv_lines(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """Write the report file ``report_lines.csv`` to the output folder; returns its lines (header first)."""
    lines = materialize(report_ops.report_csv_lines(_plan(spark, folder, wins).report_wide), "report-lines")
    report_run.write_single_text_file(lines, output_dir(spark, "report_lines.csv"))
    return lines


def org_display_names(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.org_display_names(Tables(spark, folder).organizations)


# ---- inventory ----------------------------------------------------------------


def build_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _inventory(spark, folder)


def running_inventory(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return inv_ops.running_inventory(_inventory(spark, folder), wins or DEFAULT_WINDOW)


def quiet_running_apps(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    plan = _plan(spark, folder, wins)
    return inv_ops.quiet_running_apps(plan.inventory, plan.orgs, plan.window_events)


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return inv_ops.inventory_summary(_inventory(spark, folder))


def inventory_event_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return inv_ops.inventory_event_mismatch(_inventory(spark, folder), Tables(spark, folder).events)


# ---- many windows in one job ----------------------------------------------------


def multi_window_report(
    spark: SparkSession, folder: str, last_end: datetime = DEFAULT_END, count: int = 5
) -> DataFrame:
    """The usage report of ``count`` consecutive calendar months ending at ``last_end``, in one plan."""
    wins = BillingWindows.monthly(last_end, count)
    rep = report_ops.sort_report(_plan(spark, folder, wins).usage_report)
    return with_window_bounds(rep.select("w", *report_ops.REPORT_COLUMNS), wins)


def daily_org_usage(
    spark: SparkSession, folder: str, first_day: date = date(2026, 2, 15), end_day: date = date(2026, 3, 15)
) -> DataFrame:
    """The report of every calendar day in ``[first_day, end_day)``, each day billed alone."""
    wins = BillingWindows.daily(first_day, end_day)
    rep = _plan(spark, folder, wins).usage_report
    return rep.select(
        wins.start_of(F.col("w")).cast("date").alias("day"), "org_name", "space_name", "total_gb_hours"
    )


def daily_usage_history(spark: SparkSession, folder: str) -> DataFrame:
    """The report of every day on record, from sums that are stored once for each app and day."""
    plan = _plan(spark, folder)
    sums = DailySums(spark, Scratch(spark, "daily-sums").folder)
    sums.store(plan.events)
    plan.wins = days_of(plan.events)
    plan.app_mb_seconds = sums.app_mb_seconds(plan.inventory, plan.wins)
    day = plan.wins.start_of(F.col("w")).cast("date").alias("day")
    return plan.usage_report.select(day, "org_name", "space_name", "total_gb_hours")


def org_usage_change(spark: SparkSession, folder: str, last_end: datetime = DEFAULT_END) -> DataFrame:
    """Each organization's total GB-hours in the month before ``last_end`` against the month before that."""
    wins = BillingWindows.monthly(last_end, 2)
    rep = _plan(spark, folder, wins).usage_report
    per_org = rep.groupBy("org_name").agg(
        F.sum(F.when(F.col("w") == 0, F.col("total_gb_hours"))).alias("previous_gb_hours"),
        F.sum(F.when(F.col("w") == 1, F.col("total_gb_hours"))).alias("current_gb_hours"),
    )
    return per_org.withColumn("change", F.col("current_gb_hours") - F.col("previous_gb_hours"))


# ---- the event log ------------------------------------------------------------


def state_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.state_transition_counts(Tables(spark, folder).events)


def hourly_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_event_volume(Tables(spark, folder).events)


def scaling_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.scaling_activity(Tables(spark, folder).events)


def app_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return activity.app_lifetimes(Tables(spark, folder).events)


def app_space_names(spark: SparkSession, folder: str) -> DataFrame:
    return activity.app_space_names(Tables(spark, folder).events)


def twin_events(spark: SparkSession, folder: str) -> DataFrame:
    return activity.twin_events(Tables(spark, folder).events)


def broken_event_chains(spark: SparkSession, folder: str) -> DataFrame:
    return activity.broken_event_chains(Tables(spark, folder).events)


def dropped_window_events(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return ev_ops.dropped_window_events(Tables(spark, folder).events, wins or DEFAULT_WINDOW)


def window_edge_events(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return ev_ops.window_edge_events(Tables(spark, folder).events, wins or DEFAULT_WINDOW)


def allocation_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.allocation_intervals(Tables(spark, folder).events)


def app_uptime(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    steps = intervals.allocation_intervals(Tables(spark, folder).events)
    return intervals.app_uptime(steps, wins or DEFAULT_WINDOW)


def peak_org_memory(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    steps = intervals.allocation_intervals(Tables(spark, folder).events)
    return intervals.peak_org_memory(steps, wins or DEFAULT_WINDOW)


# ---- audits around the report ---------------------------------------------------


def tied_first_events(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    plan = _plan(spark, folder, wins)
    return single(audit.tied_first_events(plan.window_events, plan.openings("first_event")))


def unknown_org_usage(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    plan = _plan(spark, folder, wins)
    return single(audit.unknown_org_usage(plan.app_mb_seconds, plan.orgs))


def billing_disabled_usage(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    plan = _plan(spark, folder, wins)
    return single(audit.billing_disabled_usage(plan.app_mb_seconds, plan.orgs))


def top_apps_per_org(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    plan = _plan(spark, folder, wins)
    return single(audit.top_apps_per_org(plan.app_gb_hours, plan.orgs))


def loaded_table_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audit.loaded_table_violations(t.events, t.organizations)


def edge_case_audit_frame(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """The audit of billing quirks for one window (lazy)."""
    wins = wins or DEFAULT_WINDOW
    plan = _plan(spark, folder, wins)
    events = plan.events
    unknown_rows = plan.app_mb_seconds.join(
        plan.orgs.select(F.col("guid").alias("org_guid")), "org_guid", "left_anti"
    )
    return audit.edge_case_audit(
        edge=ev_ops.window_edge_events(events, wins),
        ties=single(audit.tied_first_events(plan.window_events, plan.openings("first_event"))),
        twins=activity.twin_events(events),
        dropped=ev_ops.dropped_window_events(events, wins),
        space_names=activity.app_space_names(events),
        ledger=plan.usage_ledger,
        prior=plan.openings("prior_event"),
        bounds=ev_ops.boundary_times(events, wins),
        unknown_usage=unknown_rows,
        in_window_time=wins.in_range,
    )


def edge_case_audit(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """Write the audit as a table beside the report and return the written table."""
    path = output_dir(spark, "edge_case_audit")
    edge_case_audit_frame(spark, folder, wins).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- text dumps ---------------------------------------------------------------------


def read_event_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.read_event_dumps(Tables(spark, folder).dump_lines)


def read_org_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.read_org_dumps(Tables(spark, folder).dump_lines)


def read_inventory_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.read_inventory_dumps(Tables(spark, folder).dump_lines)


def dump_violations(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dump_violations(Tables(spark, folder).dump_lines)


def extract_environment_dumps(spark: SparkSession, folder: str, environment: str = "local") -> DataFrame:
    """Write one environment's three dumps (text folders) and return their lines as (file, line)."""
    t = Tables(spark, folder)
    lines = environments.environment_dump_lines(
        t.events, t.organizations, t.spaces, t.apps, t.processes, environment
    )
    out = output_dir(spark, "dumps", environment)
    environments.write_environment_dumps(lines, out, environment)
    return lines


def load_environments(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every environment's dumps and replace the three loaded tables together, or reject."""
    result = loader.load_environments(spark, Tables(spark, folder).dump_lines, output_dir(spark, "loaded"))
    return result.summary


def salvage_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Load what can be loaded of all dumps; returns what became of every line."""
    return loader.salvage_environments(spark, Tables(spark, folder).dump_lines, output_dir(spark, "salvaged"))


def ascii_dumps(spark: SparkSession, folder: str, environment: str = "local") -> DataFrame:
    """Write one environment's dumps in pure ASCII, and read the files back."""
    t = Tables(spark, folder)
    lines = environments.environment_dump_lines(t.events, t.organizations, t.spaces, t.apps, t.processes, environment)
    out = output_dir(spark, "ascii-dumps", environment)
    environments.write_environment_dumps(lines.withColumn("line", dumps.as_ascii(F.col("line"))), out, environment)
    read = environments.reread_lines(environments.read_dump_files(spark, out, f"_{environment}"))
    return read.withColumnRenamed("source_file", "file")


def report_from_dump_files(
    spark: SparkSession, folder: str, suffix: str = "*", wins: BillingWindows | None = None
) -> DataFrame:
    """Load the dump files ``<kind><suffix>.csv`` of a folder, put their environments together, and bill them.

    Stops before the report if a line is malformed or a guid repeats, or if
    no file matches.  Also writes ``report_from_files.csv`` to the output folder.
    """
    target = output_dir(spark, "loaded-files")
    result = loader.load_environments(spark, environments.read_dump_files(spark, folder, suffix), target)
    if result.version is None:
        bad = result.violations.limit(10).collect()
        raise report_run.LoadedTablesInvalid(f"the dump files cannot be loaded: {'; '.join(map(str, bad))}")
    events, orgs, inventory = (loader.read_loaded(spark, target, t) for t in ("app_usage_events", "organizations", "existing_apps"))
    plan = BillingPlan(events, orgs, inventory, wins or DEFAULT_WINDOW)
    plan.app_mb_seconds = materialize(plan.app_mb_seconds, "app-mb-seconds")
    report_run.issue_report(plan, output_dir(spark, "report_from_files.csv"))
    return report_ops.sort_report(plan.usage_report).select(*report_ops.REPORT_COLUMNS)


def environment_reports(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return environments.environment_reports(Tables(spark, folder).dump_lines, wins or DEFAULT_WINDOW)


# ---- streams (each runs until it has caught up with its input) ----------------------


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's table, empty only if no batch has written it yet; anything else that is wrong with it raises."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def stream_ingest_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest event dump lines as a stream; returns the event table's rows."""
    target, _ = ingest.ingest_dumps(spark, folder)
    return _read_or_empty(spark, target, f"{EVENT_DDL}, source_file string, line_no bigint")


def stream_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined lines of the dump ingestion stream, with reasons."""
    _, quarantine = ingest.ingest_dumps(spark, folder)
    return _read_or_empty(spark, quarantine, "source_file string, line_no bigint, reason string")


def stream_latest_app_state(spark: SparkSession, folder: str) -> DataFrame:
    return state.latest_app_state(spark, folder).read()


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return state.window_counts(state.event_counts(spark, folder).read())


def stream_hourly_org_usage(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.hourly_mb_seconds(revisions.hourly_org_usage(spark, folder).read())


def stream_incremental_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    inventory = inv_ops.build_inventory(t.processes, t.apps, t.spaces, t.organizations)
    wins = BillingWindows.monthly(DEFAULT_END, 5)
    _, reports = revisions.incremental_report(spark, folder, t.organizations, inventory)
    rep = reports.read()
    rep = rep.orderBy("w", "name_key", "space_name").select("w", *report_ops.REPORT_COLUMNS)
    return with_window_bounds(rep, wins)


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrived more than an hour behind the event time already seen."""
    return _read_or_empty(spark, late.late_events(spark, folder), late.LATE_SCHEMA)


# ---- usage history ---------------------------------------------------------------------


def _daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    inventory = inv_ops.build_inventory(t.processes, t.apps, t.spaces, t.organizations)
    return trends.daily_org_totals(trends.daily_plan(t.events, t.organizations, inventory))


def forecast_org_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Two weeks of daily GB-hours per org, forecast from the history up to the end of February 2026."""
    return trends.forecast_org_usage(materialize(_daily_totals(spark, folder), "daily-org-totals"))


def usage_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Org-days whose usage departs sharply from the org's preceding four weeks."""
    return trends.usage_anomalies(materialize(_daily_totals(spark, folder), "daily-org-totals"))


# ---- approximate summaries and package families ----------------------------------------


def approx_distinct_apps(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_apps(Tables(spark, folder).events)


def approx_memory_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_memory_percentiles(Tables(spark, folder).events)


def approx_heavy_apps(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_apps(Tables(spark, folder).events)


def package_families(spark: SparkSession, folder: str) -> DataFrame:
    return families.package_families(Tables(spark, folder).events)


def family_usage(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    plan = _plan(spark, folder, wins)
    return families.family_usage(single(plan.app_gb_hours), families.package_families(plan.events))


def family_usage_report(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    plan = _plan(spark, folder, wins)
    return families.family_usage_report(single(plan.app_mb_seconds), plan.orgs, families.package_families(plan.events))


def billing_reconciliation(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """Each app's billed GB-hours beside those of the memory that it really had allocated."""
    plan = _plan(spark, folder, wins)
    steps = intervals.allocation_intervals(plan.events)
    return reconciliation.billing_reconciliation(single(plan.app_mb_seconds), steps, plan.wins)


def explain_report(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """What each figure of the bill is made of: the events and inventory entries behind it, with their amounts."""
    return single(itemized.explain_report(_plan(spark, folder, wins)))


def itemized_bill(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """Each organization's bill by app, stored under the output folder so that it can be read alone."""
    path = output_dir(spark, "itemized-bills")
    itemized.store_bills(single(itemized.itemized_bill(_plan(spark, folder, wins), Tables(spark, folder).apps)), path)
    return itemized.read_bills(spark, path)


def buildpack_usage(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    return buildpacks.buildpack_usage(Tables(spark, folder).events, wins or DEFAULT_WINDOW)


def report_corrections(
    spark: SparkSession, folder: str, wins: BillingWindows | None = None, issued_at: datetime | None = None
) -> DataFrame:
    """What to credit or charge for events that arrived after the bill went out (by default at the window's end)."""
    plan = _plan(spark, folder, wins)
    return corrections.report_corrections(plan, Tables(spark, folder).event_deliveries, issued_at or plan.wins.t_end)


def report_from_snapshot(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """The chargeback report, read from what each app ran at a fixed date and the events since.

    Fills a new event store as a metering system would: with the events that
    had arrived when the window opened, then a snapshot, then all others,
    late ones included.
    """
    plan = _plan(spark, folder, wins)
    opened = plan.wins.t_start
    events = with_arrival(plan.events, Tables(spark, folder).event_deliveries, opened)
    store = EventStore(spark, Scratch(spark, "event-store").folder)
    store.add(events.where("arrived"), "before")
    store.take_snapshot(opened)
    store.add(events.where("NOT arrived"), "after")
    plan.events = store.events_for(plan.wins)
    return report_ops.sort_report(plan.usage_report).select(*report_ops.REPORT_COLUMNS)


def prune_event_log(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_WINDOW.t_start) -> DataFrame:
    """Write the events that reports from ``cutoff`` on need as a new log, and all others to an archive beside it.

    Both are written, whole, before the pointer of the ``event-log`` output
    moves to them, and the input stays as it is; a failed run changes nothing.
    Returns the kept events with the reason.
    """
    target, version = output_dir(spark, "event-log"), f"v-{uuid.uuid4().hex}"
    events = retention.with_keep_reason(Tables(spark, folder).events, cutoff)
    part = F.when(F.col("reason").isNull(), "archive").otherwise("log")
    events.withColumn("part", part).write.partitionBy("part").parquet(f"{target}/{version}")
    versioned.write_pointer(spark, target, version)
    return spark.read.schema(events.schema.add("part", "string")).parquet(f"{target}/{version}").where("part = 'log'").select(
        "guid", "app_guid", "created_at", "reason"
    )


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once: (guid, load, earlier_load), loads being the months of arrival.

    Loads one month after the other, as a metering system would, and holds
    each against the guids of those before.  An event that comes twice within
    a month has that month on both sides.
    """
    arrived = F.substring(F.col("arrived_at").cast("string"), 1, 7)
    deliveries = Tables(spark, folder).event_deliveries.select(F.col("event_guid").alias("guid"), arrived.alias("load"))
    deliveries = deliveries.where("guid IS NOT NULL AND load IS NOT NULL")
    months = deliveries.groupBy("load").count().orderBy("load").collect()
    blocks = max((row["count"] for row in months), default=0) // 2000 + 1
    register = GuidRegister(spark, Scratch(spark, "guid-register").folder, blocks)
    again = deliveries.groupBy("guid", "load").count().where("count > 1")
    found = again.select("guid", "load", F.col("load").alias("earlier_load"))
    for k, row in enumerate(months):
        load = deliveries.where(F.col("load") == row.load)
        if k:
            found = found.unionByName(register.repeats(load).withColumn("load", F.lit(row.load)))
        register.add(load, row.load)
    return found


# ---- complete runs with stored outputs ---------------------------------------------------


def report_stages(spark: SparkSession, folder: str, wins: BillingWindows | None = None) -> DataFrame:
    """Store and register every stage of a report run; returns the row count of each stage."""
    return report_run.store_stages(_plan(spark, folder, wins), output_dir(spark, "report_stages"))
