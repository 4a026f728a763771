"""Itemized bills and explained figures add up to the report."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import functions as F

from builders import at, plan, process, start, stop
from frames import assert_same_rows, spark_rows
from gbhours import jobs
from gbhours.functions.billing import round_gb_hours
from gbhours.plans import itemized
from gbhours.sources.tables import Tables

CELL = ["org_name", "space_name", "tier"]


def _tiers(spark, folder):
    tiers = jobs.tier_usage(spark, folder).where("lower(org_name) <> 'paas' AND total_gb_hours IS NOT NULL")
    return {tuple(r)[:3]: r.total_gb_hours for r in tiers.collect()}


def test_items_add_up_and_go_to_the_greatest_remainders(spark, small_dir):
    tiers, cells = _tiers(spark, small_dir), defaultdict(list)
    named = spark.read.parquet(f"{small_dir}/organizations.parquet")
    usage = jobs.app_mb_seconds(spark, small_dir).join(named.select(F.col("guid").alias("org_guid"), F.lower("name").alias("key")), "org_guid")
    exact = {tuple(r)[:4]: r.mb for r in usage.groupBy("key", "space_name", "tier", "app_guid").agg(F.sum("mb_seconds").alias("mb")).collect()}
    for r in jobs.itemized_bill(spark, small_dir).collect():
        cells[r.org_name, r.space_name, r.tier].append((r.app_guid, r.gb_hours))
    assert cells.keys() == tiers.keys()
    for (org, space, tier), found in cells.items():
        hours = {app: exact[org.lower(), space, tier, app] / Decimal(3686400) for app, _ in found}
        floors = {app: h.quantize(Decimal("0.01"), ROUND_FLOOR) for app, h in hours.items()}
        missing = int((tiers[org, space, tier] - sum(floors.values())) * 100)
        for app in sorted(hours, key=lambda a: (floors[a] - hours[a], a))[:missing]:
            floors[app] += Decimal("0.01")
        assert dict(found) == floors and len(found) == len(floors)


def test_explained_amounts_add_up(spark, small_dir):
    rows = jobs.explain_report(spark, small_dir)
    sums = rows.groupBy(*CELL).agg(round_gb_hours(F.sum("mb_seconds")).alias("h")).where("h IS NOT NULL")
    assert {tuple(r)[:3]: r.h for r in sums.collect()} == _tiers(spark, small_dir)
    ledger = jobs.usage_ledger(spark, small_dir)
    known = Tables(spark, small_dir).organizations.where("lower(name) <> 'paas'").select(F.col("guid").alias("org_guid"))
    expected = ledger.join(known, "org_guid", "left_semi")
    assert_same_rows(spark_rows(rows.select(*expected.columns).distinct()), spark_rows(expected), label="ledger rows")


def test_events_behind_a_figure(spark):
    events = [start("a", "o", at(21, 12), guid="2"), start("a", "o", at(21, 12), guid="1"), stop("b", "o", at(23), guid="3")]
    p = plan(spark, events, [("o", "Org")], [process("q", "o", at(1), None, "STARTED", 1, 1024)])
    found = {(r.app_guid, r.event_guid, r.instance_count): r.mb_seconds for r in itemized.explain_report(p).collect()}
    half, day = 1024 * 43200, 1024 * 86400
    # The twins open the app and start it together; only the first of them counts.
    assert found == {("a", "1", 0): 0, ("a", "2", 0): None, ("a", "1", 1): half, ("a", "2", 1): None, ("b", "3", 1): day, ("q", None, 1): day}


def test_a_bill_can_be_read_alone(spark, tmp_path):
    rows = [("A/b", "x"), ("", "y"), ("é" * 300, "z")]
    itemized.store_bills(spark.createDataFrame(rows, "org_name string, item string"), str(tmp_path / "bills"))
    for row in rows:
        assert spark_rows(itemized.read_bills(spark, str(tmp_path / "bills"), row[0])) == [row]
