"""Descriptive statistics of the event log: transitions, volume, scaling, lifetimes, data quality.

All of these are grouped aggregates with partial (map-side) aggregation,
so the busiest app is combined before any shuffle.  The one sequential
question, "what did the app's previous billable events say", uses the
day-bucketed neighbour lookup of :mod:`gbhours.operators.timeline`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gbhours.functions.billing import hour_of, is_billable
from gbhours.operators.timeline import with_neighbour
from gbhours.sources.tables import EVENT_COLUMNS


def state_transition_counts(events: DataFrame) -> DataFrame:
    """How often each (previous_state, state) pair occurs, and across how many apps."""
    return events.groupBy("previous_state", "state").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("app_guid").alias("apps")
    )


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Events per hour and state over the whole log."""
    return events.groupBy(hour_of(F.col("created_at")).alias("hour"), "state").agg(F.count(F.lit(1)).alias("events"))


def scaling_activity(events: DataFrame) -> DataFrame:
    """Per app and day: scale-ups, scale-downs, memory resizes and plain restarts of running apps."""
    running = events.where(
        (F.col("state") == "STARTED")
        & (F.col("previous_state") == "STARTED")
        & F.col("previous_instance_count").isNotNull()
        & F.col("previous_memory_in_mb_per_instance").isNotNull()
    )
    n, pn = F.col("instance_count"), F.col("previous_instance_count")
    m, pm = F.col("memory_in_mb_per_instance"), F.col("previous_memory_in_mb_per_instance")
    daily = running.groupBy("app_guid", F.to_date("created_at").alias("day")).agg(
        F.count_if(n > pn).alias("scale_ups"),
        F.count_if(n < pn).alias("scale_downs"),
        F.count_if(m != pm).alias("resizes"),
        F.count_if((n == pn) & (m == pm)).alias("restarts"),
    )
    return daily.where("scale_ups + scale_downs + resizes + restarts > 0")


def app_lifetimes(events: DataFrame) -> DataFrame:
    """Per app: first and last event, events, starts, stops and distinct space names."""
    st, pv = F.col("state"), F.col("previous_state")
    return events.groupBy("app_guid").agg(
        F.min("created_at").alias("first_event_at"),
        F.max("created_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if((st == "STARTED") & (pv == "STOPPED")).alias("starts"),
        F.count_if((st == "STOPPED") & (pv == "STARTED")).alias("stops"),
        F.count_distinct("space_name").alias("space_names"),
    )


def app_space_names(events: DataFrame) -> DataFrame:
    """Apps seen under two or more space names: one row per (app, name) with first / last seen."""
    names = events.groupBy("app_guid", "space_name").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    per_app = Window.partitionBy("app_guid")
    return (
        names.withColumn("_names", F.count(F.lit(1)).over(per_app))
        .where(F.col("_names") >= 2)
        .drop("_names")
    )


def twin_events(events: DataFrame) -> DataFrame:
    """Groups of events equal in every column but the guid (NULL equals NULL).

    Events meet by the SHA-256 of their columns, so that only a few short
    values of each are shuffled.  Every value stands there with its length,
    and so no two different events have the same text.
    """
    def told(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    shown = ("app_guid", "created_at", "state")
    others = [c for c in EVENT_COLUMNS if c not in ("guid", *shown)]
    digest = F.unhex(F.sha2(F.concat(*map(told, others)), 256)).alias("digest")
    groups = events.select("guid", *shown, digest).groupBy(*shown, "digest").agg(
        F.min("guid").alias("first_guid"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("first_guid", "app_guid", "created_at", "state", "copies")


def broken_event_chains(events: DataFrame) -> DataFrame:
    """Billable events whose previous allocation matches none of the app's preceding billable events.

    The preceding events are all billable-state rows at the app's greatest
    earlier time.  Per (app, time) the allocations present are gathered
    into a small set, the previous time's set is found with the skew-safe
    neighbour lookup, and each event is checked against it.
    """
    billable = events.where(is_billable("state"))
    alloc = F.struct(
        F.col("state").alias("state"),
        F.col("memory_in_mb_per_instance").alias("memory"),
        F.col("instance_count").alias("count"),
    )
    at_time = billable.groupBy("app_guid", "created_at").agg(F.collect_set(alloc).alias("allocs"))
    chained = with_neighbour(at_time, "app_guid", "created_at", "allocs", "prev").select(
        "app_guid", "created_at", "prev_allocs"
    )
    checked = billable.select(
        "guid", "app_guid", "created_at", "previous_state", "previous_memory_in_mb_per_instance", "previous_instance_count"
    ).join(chained.where(F.col("prev_allocs").isNotNull()), on=["app_guid", "created_at"], how="inner")
    matches = F.exists(
        F.col("prev_allocs"),
        lambda a: (a["state"] == F.col("previous_state"))
        & (a["memory"] == F.col("previous_memory_in_mb_per_instance"))
        & (a["count"] == F.col("previous_instance_count")),
    )
    return checked.where(~F.coalesce(matches, F.lit(False))).select("guid", "app_guid", "created_at")


# Reference SQL (DuckDB, tables as views under their own names) restating
# what each statistic returns; used by the tests as an independent check.

STATE_TRANSITION_COUNTS_SQL = """
SELECT previous_state, state, count(*) AS events, count(DISTINCT app_guid) AS apps
FROM app_usage_events GROUP BY previous_state, state
"""

HOURLY_EVENT_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS hour, state, count(*) AS events
FROM app_usage_events GROUP BY 1, 2
"""

SCALING_ACTIVITY_SQL = """
SELECT * FROM (
    SELECT app_guid, CAST(created_at AS DATE) AS day,
           count(*) FILTER (WHERE instance_count > previous_instance_count) AS scale_ups,
           count(*) FILTER (WHERE instance_count < previous_instance_count) AS scale_downs,
           count(*) FILTER (WHERE memory_in_mb_per_instance <> previous_memory_in_mb_per_instance) AS resizes,
           count(*) FILTER (WHERE instance_count = previous_instance_count
                            AND memory_in_mb_per_instance = previous_memory_in_mb_per_instance) AS restarts
    FROM app_usage_events
    WHERE state = 'STARTED' AND previous_state = 'STARTED'
      AND previous_instance_count IS NOT NULL AND previous_memory_in_mb_per_instance IS NOT NULL
    GROUP BY 1, 2
) WHERE scale_ups + scale_downs + resizes + restarts > 0
"""

APP_LIFETIMES_SQL = """
SELECT app_guid, min(created_at) AS first_event_at, max(created_at) AS last_event_at, count(*) AS events,
       count(*) FILTER (WHERE state = 'STARTED' AND previous_state = 'STOPPED') AS starts,
       count(*) FILTER (WHERE state = 'STOPPED' AND previous_state = 'STARTED') AS stops,
       count(DISTINCT space_name) AS space_names
FROM app_usage_events GROUP BY app_guid
"""

APP_SPACE_NAMES_SQL = """
SELECT app_guid, space_name, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS events
FROM app_usage_events
WHERE app_guid IN (SELECT app_guid FROM app_usage_events GROUP BY app_guid HAVING count(DISTINCT space_name) >= 2)
GROUP BY app_guid, space_name
"""

TWIN_EVENTS_SQL = """
SELECT min(guid) AS first_guid, app_guid, created_at, state, count(*) AS copies
FROM app_usage_events
GROUP BY created_at, instance_count, memory_in_mb_per_instance, state, app_guid, app_name, space_guid,
         space_name, org_guid, buildpack_guid, buildpack_name, package_state, parent_app_name, parent_app_guid,
         process_type, task_guid, task_name, package_guid, previous_state, previous_package_state,
         previous_memory_in_mb_per_instance, previous_instance_count
HAVING count(*) >= 2
"""

BROKEN_EVENT_CHAINS_SQL = """
WITH b AS (SELECT * FROM app_usage_events WHERE state IN ('STARTED', 'STOPPED')),
prev AS (
    SELECT e.guid, e.app_guid, e.created_at, e.previous_state, e.previous_memory_in_mb_per_instance,
           e.previous_instance_count,
           (SELECT max(p.created_at) FROM b p WHERE p.app_guid = e.app_guid AND p.created_at < e.created_at) AS pt
    FROM b e
)
SELECT guid, app_guid, created_at FROM prev e
WHERE pt IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM b p WHERE p.app_guid = e.app_guid AND p.created_at = e.pt
      AND p.state = e.previous_state AND p.memory_in_mb_per_instance = e.previous_memory_in_mb_per_instance
      AND p.instance_count = e.previous_instance_count)
"""
