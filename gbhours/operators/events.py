"""Event-level operators: the billable in-window events and their signed deltas.

The usage integral over a window is an order-free sum: every in-window
event retracts the allocation it replaces and adds the new one, each for
the seconds left until the window ends.  No sort of the log is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import is_billable, ntz, whole_seconds_between, zero_if_stopped
from gbhours.operators.window import BillingWindows

LEDGER_COLUMNS = (
    "created_at",
    "app_guid",
    "org_guid",
    "space_name",
    "state",
    "memory_in_mb_per_instance",
    "instance_count",
    "dt",
)

WINDOW_EVENT_COLUMNS = (
    "created_at",
    "app_guid",
    "org_guid",
    "space_name",
    "previous_state",
    "previous_memory_in_mb_per_instance",
    "previous_instance_count",
    "state",
    "memory_in_mb_per_instance",
    "instance_count",
    "dt",
)


def window_events(events: DataFrame, wins: BillingWindows, keep: tuple[str, ...] = ()) -> DataFrame:
    """Billable in-window events, stopped sides zeroed, with seconds left to the window end.

    Output has a window index ``w`` plus the window-event columns, and those
    named in ``keep``.  The
    time bounds are plain literal comparisons, so they reach the Parquet
    scan as pushed filters.
    """
    ev = events.where(wins.in_range(F.col("created_at")))
    ev = ev.where(is_billable("state") & is_billable("previous_state"))
    ev = ev.withColumn("w", wins.bucket(F.col("created_at")))
    return ev.select(
        "w",
        "created_at",
        "app_guid",
        "org_guid",
        "space_name",
        "previous_state",
        "previous_memory_in_mb_per_instance",
        zero_if_stopped("previous_state", "previous_instance_count").alias("previous_instance_count"),
        "state",
        "memory_in_mb_per_instance",
        zero_if_stopped("state", "instance_count").alias("instance_count"),
        whole_seconds_between(F.col("created_at"), wins.end_of(F.col("w"))).alias("dt"),
        *keep,
    )


def signed_deltas(in_window: DataFrame, keep: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """A retraction and an addition per in-window event, as a distinct set.

    The retraction carries the previous state and memory with the
    previous count negated; the addition carries the current values.
    Equal rows collapse, so twin events count once; ``tasks`` is how many
    tasks share the rows of several windows.
    """
    sides = F.array(
        F.struct(
            F.col("previous_state").alias("state"),
            F.col("previous_memory_in_mb_per_instance").alias("memory_in_mb_per_instance"),
            (-F.col("previous_instance_count")).alias("instance_count"),
        ),
        F.struct(
            F.col("state").alias("state"),
            F.col("memory_in_mb_per_instance").alias("memory_in_mb_per_instance"),
            F.col("instance_count").alias("instance_count"),
        ),
    )
    if tasks:  # dealt as one row for each event; a task that reads the log holds all rows that it deals
        in_window = in_window.repartition(tasks, "w", "app_guid", "created_at")
    unpivoted = in_window.select("w", "created_at", "app_guid", "org_guid", "space_name", "dt", *keep, F.inline(sides))
    return unpivoted.select("w", *LEDGER_COLUMNS, *keep).distinct()


def boundary_times(events: DataFrame, wins: BillingWindows) -> DataFrame:
    """Per app: first billable in-window time, first time after, last time before the window.

    One grouped aggregate over the log; conditional min / max combine
    map-side, so even the busiest app costs one row per task in the shuffle.
    """
    ts = F.col("created_at")
    both = is_billable("state") & is_billable("previous_state")
    return events.groupBy("app_guid").agg(
        F.min(F.when(wins.in_range(ts) & both, ts)).alias("first_in_window"),
        F.min(F.when((ts > ntz(wins.t_end)) & is_billable("previous_state"), ts)).alias("next_after"),
        F.max(F.when((ts < ntz(wins.t_start)) & is_billable("state"), ts)).alias("last_before"),
    )


def dropped_window_events(events: DataFrame, wins: BillingWindows) -> DataFrame:
    """In-window events billing ignores because a side is not billable, with the reason."""
    ev = events.where(wins.in_range(F.col("created_at")))
    ev = ev.where(~(is_billable("state") & is_billable("previous_state")))
    return ev.select(
        "guid",
        "app_guid",
        "created_at",
        "state",
        "previous_state",
        F.when(~is_billable("state"), F.lit("state")).otherwise(F.lit("previous_state")).alias("reason"),
    )


def window_edge_events(events: DataFrame, wins: BillingWindows) -> DataFrame:
    """Events exactly on the window start or end."""
    ts = F.col("created_at")
    ev = events.where((ts == ntz(wins.t_start)) | (ts == ntz(wins.t_end)))
    return ev.select(
        "guid",
        "app_guid",
        "created_at",
        F.when(ts == ntz(wins.t_start), F.lit("start")).otherwise(F.lit("end")).alias("edge"),
        "state",
        "previous_state",
    )
