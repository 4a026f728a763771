"""The billing pipeline as one lazy plan over any number of consecutive windows.

``BillingPlan`` wires the operators together; every stage is a DataFrame
carrying a window index ``w``.  Nothing runs until an action, and Catalyst
sees the whole plan: time bounds reach the scans, columns are pruned, and
the per-app work shuffles on app and time rather than on app alone.

Stage outline (single scan of the history for the openings, one windowed
scan for the deltas, one column scan for the set of apps with events)::

    window_events ── signed_deltas ─────────────┐
    deciding events ── openings (first/next/prior)├─ usage_ledger ── app_mb_seconds
    inventory ── opening_inventory ──────────────┘        │
                                             tier_usage ── space_totals / usage_report
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.operators import events as ev_ops
from gbhours.operators import ledger as ledger_ops
from gbhours.operators import opening as open_ops
from gbhours.operators import report as report_ops
from gbhours.operators.inventory import build_inventory
from gbhours.operators.window import BillingWindows
from gbhours.sources.tables import Tables

STAGE_NAMES = (
    "report_window",
    "window_events",
    "signed_deltas",
    "opening_first_event",
    "opening_next_event",
    "opening_prior_event",
    "opening_inventory",
    "usage_ledger",
    "app_mb_seconds",
    "app_gb_hours",
    "tier_usage",
    "usage_report",
)


@dataclass
class BillingPlan:
    """Lazy stages of the usage report for the windows ``wins``.

    ``inventory`` is the process inventory (as built by
    :func:`gbhours.operators.inventory.build_inventory`); ``orgs`` needs
    ``guid`` and ``name``.
    """

    events: DataFrame
    orgs: DataFrame
    inventory: DataFrame
    wins: BillingWindows

    @classmethod
    def from_tables(cls, tables: Tables, wins: BillingWindows) -> "BillingPlan":
        inv = build_inventory(tables.processes, tables.apps, tables.spaces, tables.organizations)
        return cls(tables.events, tables.organizations, inv, wins)

    @cached_property
    def window_events(self) -> DataFrame:
        return ev_ops.window_events(self.events, self.wins)

    @cached_property
    def tasks(self) -> int | None:
        """How many tasks share the rows of several windows."""
        return open_ops.tasks_for(self.events, self.wins)

    @property
    def many_windows(self) -> bool:
        return self.wins.count >= open_ops.MANY_WINDOWS

    @cached_property
    def signed_deltas(self) -> DataFrame:
        return ev_ops.signed_deltas(self.window_events, tasks=self.tasks)

    @cached_property
    def event_openings(self) -> DataFrame:
        return open_ops.event_openings(self.events, self.wins, tasks=self.tasks)

    @cached_property
    def inventory_openings(self) -> DataFrame:
        return open_ops.inventory_openings(self.inventory, self.events, self.wins)

    def openings(self, rule: str) -> DataFrame:
        src = self.inventory_openings if rule == "inventory" else self.event_openings
        return open_ops.select_rule(src, rule)

    @cached_property
    def covered_apps(self) -> DataFrame:
        return open_ops.covered_apps(self.window_events, self.event_openings)

    @cached_property
    def usage_ledger(self) -> DataFrame:
        parts = (self.signed_deltas, self.event_openings, self.inventory_openings)
        return ledger_ops.usage_ledger(*parts, tasks=self.tasks, by_week=not self.many_windows)

    @cached_property
    def app_mb_seconds(self) -> DataFrame:
        return ledger_ops.app_mb_seconds(self.usage_ledger)

    @cached_property
    def app_gb_hours(self) -> DataFrame:
        return ledger_ops.app_gb_hours(self.app_mb_seconds)

    @cached_property
    def tier_usage(self) -> DataFrame:
        return report_ops.tier_usage(self.app_mb_seconds, self.orgs, self.tasks if self.many_windows else None)

    @cached_property
    def space_totals(self) -> DataFrame:
        return report_ops.space_totals(self.tier_usage)

    @cached_property
    def report_wide(self) -> DataFrame:
        return report_ops.report_with_tiers(self.tier_usage)

    @cached_property
    def usage_report(self) -> DataFrame:
        return report_ops.usage_report(self.report_wide)


def with_window_bounds(df: DataFrame, wins: BillingWindows) -> DataFrame:
    """Replace the window index by window_start and window_end columns."""
    rest = [c for c in df.columns if c != "w"]
    return df.select(
        wins.start_of(F.col("w")).alias("window_start"), wins.end_of(F.col("w")).alias("window_end"), *rest
    )


def single(df: DataFrame) -> DataFrame:
    """Drop the window index of a one-window stage."""
    return df.drop("w")
