"""Allocations as step functions of time: intervals, uptime and peak load.

``allocation_intervals`` rebuilds each app's allocated memory from its
billable events alone (previous values unused): one interval per distinct
event time, up to the app's next event time.  The next time comes from the
day-bucketed neighbour lookup, so the busiest app is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gbhours.functions.billing import micros_between, is_billable, ntz
from gbhours.operators.timeline import DAY, dealt_by_day, with_neighbour
from gbhours.operators.window import BillingWindows


def allocation_intervals(events: DataFrame) -> DataFrame:
    """Per app and distinct billable event time: allocated MB until the next such time (NULL: open)."""
    billable = dealt_by_day(events.where(is_billable("state")), "app_guid", "created_at")
    alloc = F.when(F.col("state") == "STOPPED", F.lit(0).cast("bigint")).otherwise(
        F.col("memory_in_mb_per_instance").cast("bigint") * F.col("instance_count").cast("bigint")
    )
    # The largest allocation at a time wins; among its rows the least org guid.
    per_time = billable.groupBy("app_guid", DAY, "created_at").agg(
        F.min(F.struct((-alloc).alias("neg"), F.col("org_guid").alias("org"))).alias("pick")
    )
    per_time = per_time.select(
        "app_guid",
        DAY,
        "created_at",
        F.col("pick.org").alias("org_guid"),
        (-F.col("pick.neg")).alias("allocated_mb"),
    )
    linked = with_neighbour(per_time, "app_guid", "created_at", "allocated_mb", "next")
    return linked.select(
        "app_guid",
        F.col("created_at").alias("valid_from"),
        F.col("next_created_at").alias("valid_to"),
        "org_guid",
        "allocated_mb",
    )


def _overlaps(wins: BillingWindows) -> F.Column:
    return (F.col("valid_from") < ntz(wins.t_end)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > ntz(wins.t_start))
    )


def app_uptime(intervals: DataFrame, wins: BillingWindows) -> DataFrame:
    """Seconds of the window each app had memory allocated, and that share of the window."""
    inside = intervals.where(_overlaps(wins))
    start = F.greatest(F.col("valid_from"), ntz(wins.t_start))
    end = F.least(F.coalesce(F.col("valid_to"), ntz(wins.t_end)), ntz(wins.t_end))
    seconds = micros_between(start, end).cast("double") / F.lit(1e6)
    interval = float(int((wins.t_end - wins.t_start).total_seconds() // 1))
    per_app = inside.groupBy("app_guid").agg(
        F.coalesce(F.sum(F.when(F.col("allocated_mb") > 0, seconds)), F.lit(0.0)).alias("running_seconds")
    )
    return per_app.withColumn("uptime_ratio", F.col("running_seconds") / F.lit(interval))


def org_load_changes(intervals: DataFrame, wins: BillingWindows) -> DataFrame:
    """Per org and time of the window, the net change of allocated MB; what is there at its start is a change then."""
    t0 = ntz(wins.t_start)
    # Memory of unknown orgs is no org's load.
    mb = F.when(F.col("org_guid").isNotNull(), F.coalesce("allocated_mb", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    changes = F.array(
        F.struct(F.greatest("valid_from", t0).alias("t"), mb.alias("delta")),
        F.struct(F.col("valid_to").alias("t"), (-mb).alias("delta")),
        F.struct(t0.alias("t"), F.lit(0).cast("bigint").alias("delta")),  # every org has a load when the window opens
    )
    steps = intervals.where(_overlaps(wins)).select("org_guid", F.inline(changes)).where(F.col("t") < ntz(wins.t_end))
    return steps.groupBy("org_guid", "t").agg(F.sum("delta").alias("delta"))


def peak_org_memory(intervals: DataFrame, wins: BillingWindows) -> DataFrame:
    """Each org's highest total allocated MB at any instant of the window, and when it was first reached.

    Every day tells its total change and its peak above the load that it
    begins with; the loads then follow from one row per org and day.
    """
    steps = org_load_changes(intervals, wins).withColumn(DAY, F.to_date("t"))
    in_day = Window.partitionBy("org_guid", DAY).orderBy("t")
    days = steps.withColumn("load", F.sum("delta").over(in_day)).groupBy("org_guid", DAY).agg(
        F.min(F.struct((-F.col("load")).alias("neg"), "t")).alias("top"), F.sum("delta").alias("total")
    )
    before = Window.partitionBy("org_guid").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("total").over(before), F.lit(0))
    tops = days.select("org_guid", F.struct((F.col("top.neg") - carried).alias("neg"), F.col("top.t").alias("t")).alias("top"))
    best = tops.groupBy("org_guid").agg(F.min("top").alias("b"))
    return best.select("org_guid", (-F.col("b.neg")).cast("bigint").alias("peak_mb"), F.col("b.t").alias("peak_at"))


# Reference SQL (DuckDB) of the intervals and the default window's uptime
# and peaks, used by the tests as an independent check.

ALLOCATION_INTERVALS_SQL = """
WITH b AS (
    SELECT app_guid, created_at, org_guid,
           CASE WHEN state = 'STOPPED' THEN 0
                ELSE CAST(memory_in_mb_per_instance AS BIGINT) * instance_count END AS mb
    FROM app_usage_events WHERE state IN ('STARTED', 'STOPPED')
),
t AS (
    SELECT app_guid, created_at, max(mb) AS allocated_mb FROM b GROUP BY 1, 2
),
o AS (
    SELECT t.app_guid, t.created_at, t.allocated_mb,
           (SELECT min(b.org_guid) FROM b WHERE b.app_guid = t.app_guid AND b.created_at = t.created_at
              AND b.mb = t.allocated_mb) AS org_guid
    FROM t
)
SELECT app_guid, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY app_guid ORDER BY created_at) AS valid_to,
       org_guid, allocated_mb
FROM o
"""

APP_UPTIME_SQL = f"""
WITH i AS ({ALLOCATION_INTERVALS_SQL}),
c AS (
    SELECT app_guid, allocated_mb,
           greatest(valid_from, TIMESTAMP '2026-02-15') AS s,
           least(coalesce(valid_to, TIMESTAMP '2026-03-15'), TIMESTAMP '2026-03-15') AS e
    FROM i
    WHERE valid_from < TIMESTAMP '2026-03-15' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-02-15')
)
SELECT app_guid,
       coalesce(sum(CASE WHEN allocated_mb > 0 THEN (epoch_us(e) - epoch_us(s)) / 1e6 END), 0) AS running_seconds,
       coalesce(sum(CASE WHEN allocated_mb > 0 THEN (epoch_us(e) - epoch_us(s)) / 1e6 END), 0) / 2419200.0
           AS uptime_ratio
FROM c GROUP BY app_guid
"""

PEAK_ORG_MEMORY_SQL = f"""
WITH i AS ({ALLOCATION_INTERVALS_SQL}),
active AS (
    SELECT DISTINCT org_guid FROM i
    WHERE valid_from < TIMESTAMP '2026-03-15' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-02-15')
),
points AS (
    SELECT org_guid, TIMESTAMP '2026-02-15' AS t FROM active
    UNION
    SELECT i.org_guid, i.valid_from FROM i JOIN active a ON a.org_guid = i.org_guid
    WHERE i.valid_from > TIMESTAMP '2026-02-15' AND i.valid_from < TIMESTAMP '2026-03-15'
    UNION
    SELECT i.org_guid, i.valid_to FROM i JOIN active a ON a.org_guid = i.org_guid
    WHERE i.valid_to > TIMESTAMP '2026-02-15' AND i.valid_to < TIMESTAMP '2026-03-15'
),
loads AS (
    SELECT p.org_guid, p.t,
           coalesce((SELECT sum(i.allocated_mb) FROM i WHERE i.org_guid = p.org_guid AND i.valid_from <= p.t
                      AND (i.valid_to IS NULL OR i.valid_to > p.t)), 0) AS load
    FROM points p
)
SELECT org_guid, CAST(max(load) AS BIGINT) AS peak_mb, arg_min(t, (-load, t)) AS peak_at
FROM loads GROUP BY org_guid
"""
