"""Usage by buildpack, the runtime that an app was last seen with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import micros_between, ntz
from gbhours.operators.intervals import ALLOCATION_INTERVALS_SQL, allocation_intervals
from gbhours.operators.reconciliation import gb_hours_sql
from gbhours.operators.timeline import latest_mark
from gbhours.operators.window import BillingWindows


def buildpack_usage(events: DataFrame, wins: BillingWindows) -> DataFrame:
    """Apps and GB-hours that each buildpack and organization really had allocated in the window.

    An allocation counts for the buildpack known when it began; one that is
    set while an app runs counts from its next allocation on.
    """
    start, end = ntz(wins.t_start), ntz(wins.t_end)
    shared = micros_between(F.greatest("valid_from", start), F.least(F.coalesce("valid_to", end), end))
    held = allocation_intervals(events).where((F.col("allocated_mb") > 0) & (F.col("valid_from") < end))
    held = held.where(F.coalesce(F.col("valid_to") > start, F.lit(True))).select(
        "app_guid", F.col("valid_from").alias("at"),
        F.struct("org_guid", (F.col("allocated_mb").cast("decimal(19,0)") * shared.cast("decimal(18,0)")).alias("mb_micros")).alias("held"),
    )
    named = events.where("buildpack_name IS NOT NULL").select(
        "app_guid", F.col("created_at").alias("at"), F.struct("created_at", "guid", "buildpack_name").alias("mark")
    )
    known = latest_mark(held.unionByName(named, allowMissingColumns=True), "app_guid", "at", "mark", "known").where("held IS NOT NULL")
    usage = known.groupBy(F.col("known.buildpack_name").alias("buildpack_name"), F.col("held.org_guid").alias("org_guid")).agg(
        F.count_distinct("app_guid").alias("apps"), F.sum("held.mb_micros").cast("decimal(33,0)").alias("mb_micros")
    )
    return usage.selectExpr("buildpack_name", "org_guid", "apps", f"{gb_hours_sql('mb_micros')} AS gb_hours")


# Reference SQL (DuckDB), used by the tests.
BUILDPACK_USAGE_SQL = f"""
WITH held AS (
    SELECT app_guid, valid_from, org_guid, allocated_mb::HUGEINT * (
        epoch_us(least(coalesce(valid_to, TIMESTAMP '2026-03-15'), TIMESTAMP '2026-03-15'))
        - epoch_us(greatest(valid_from, TIMESTAMP '2026-02-15'))) AS mb_micros
    FROM ({ALLOCATION_INTERVALS_SQL})
    WHERE allocated_mb > 0 AND valid_from < TIMESTAMP '2026-03-15' AND coalesce(valid_to > TIMESTAMP '2026-02-15', true)
), known AS (
    SELECT h.app_guid, h.valid_from, any_value(h.org_guid) AS org_guid, any_value(h.mb_micros) AS mb_micros,
           max({{'at': e.created_at, 'guid': e.guid, 'name': e.buildpack_name}}).name AS buildpack_name
    FROM held h LEFT JOIN app_usage_events e
      ON e.app_guid = h.app_guid AND e.created_at <= h.valid_from AND e.buildpack_name IS NOT NULL
    GROUP BY h.app_guid, h.valid_from
)
SELECT buildpack_name, org_guid, count(DISTINCT app_guid) AS apps,
       CAST((sum(mb_micros) * 200 + 3686400000000) // 7372800000000 AS DECIMAL(38,0)) / 100 AS gb_hours
FROM known GROUP BY buildpack_name, org_guid
"""
