"""Small hand-made inputs for the billing pipeline."""

from __future__ import annotations

import itertools
from datetime import datetime

from gbhours.operators import report as report_ops
from gbhours.operators.window import BillingWindows
from gbhours.plans.billing import BillingPlan
from gbhours.sources.tables import EVENT_SCHEMA, INVENTORY_SCHEMA

DAY_START = datetime(2017, 10, 21)
DAY_END = datetime(2017, 10, 22)
ONE_DAY = BillingWindows.single(DAY_START, DAY_END)
_ids = itertools.count()


def at(day: int, hh: int = 0, mm: int = 0, ss: float = 0.0) -> datetime:
    whole = int(ss)
    return datetime(2017, 10, day, hh, mm, whole, int(round((ss - whole) * 1e6)))


def event(app, org, ts, prev, state, space="test space", guid=None):
    """``prev`` and ``state`` are (state, instances, memory) or None for NULL previous values."""
    p_state, p_count, p_mem = prev if prev else (None, None, None)
    s_state, s_count, s_mem = state
    row = {name: None for name in EVENT_SCHEMA.fieldNames()}
    row.update(
        guid=guid or f"ev-{next(_ids)}",
        created_at=ts,
        instance_count=s_count,
        memory_in_mb_per_instance=s_mem,
        state=s_state,
        app_guid=app,
        app_name=app,
        space_guid=f"{space}-guid",
        space_name=space,
        org_guid=org,
        previous_state=p_state,
        previous_memory_in_mb_per_instance=p_mem,
        previous_instance_count=p_count,
    )
    return tuple(row[n] for n in EVENT_SCHEMA.fieldNames())


def process(app, org, created, updated, state, instances, memory, space="test space"):
    return (app, app, created, updated, f"{space}-guid", space, org, memory, instances, state)


def start(app, org, ts, count=1, mem=1024, **kw):
    return event(app, org, ts, ("STOPPED", count, mem), ("STARTED", count, mem), **kw)


def stop(app, org, ts, count=1, mem=1024, **kw):
    return event(app, org, ts, ("STARTED", count, mem), ("STOPPED", count, mem), **kw)


def plan(spark, events, orgs, inventory=(), wins=ONE_DAY) -> BillingPlan:
    ev = spark.createDataFrame(list(events), EVENT_SCHEMA)
    og = spark.createDataFrame(list(orgs), "guid string, name string")
    inv = spark.createDataFrame(list(inventory), INVENTORY_SCHEMA)
    return BillingPlan(ev, og, inv, wins)


def report_lines(spark, events, orgs, inventory=(), wins=ONE_DAY) -> list[str]:
    """The report file's lines after the header."""
    p = plan(spark, events, orgs, inventory, wins)
    rows = report_ops.report_csv_lines(p.report_wide).orderBy("line_no").collect()
    return [r["line"] for r in rows[1:]]
