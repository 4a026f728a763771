"""Which events later reports still need."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import is_billable, ntz
from gbhours.session import materialize
from gbhours.sources.guids import bloom_filters, may_hold


def with_keep_reason(events: DataFrame, cutoff: datetime) -> DataFrame:
    """The events with the ``reason`` why windows from ``cutoff`` on need them, NULL where none does.

    - ``recent``: not before the cutoff.
    - ``opening``: the app's last billable events before it, which say what the app opens with.
    - ``presence``: the last events of an app that has neither; they stop the inventory from billing it.

    Each app's deciding time comes from one pre-aggregated pass.  A Bloom
    filter of apps and times, some two bytes for each app, shows most older
    events to be none of them where they are read; only the others are moved
    to meet those times, so that the log is not shuffled.
    """
    at, start = F.col("created_at"), ntz(cutoff)
    apps = events.groupBy("app_guid").agg(
        F.max(F.when(is_billable("state") & (at < start), at)).alias("opening"), F.max(at).alias("last")
    )
    deciding = materialize(apps.where(F.col("opening").isNotNull() | (F.col("last") < start)).select(
        F.col("app_guid").alias("app"), F.coalesce("opening", "last").alias("time"), F.col("opening").isNotNull().alias("opens")
    ), "deciding-times")
    blocks = F.lit(deciding.count() // 2000 + 1)
    placed = deciding.withColumn("block", F.pmod(F.xxhash64("app", "time"), blocks))
    filters = F.broadcast(bloom_filters(placed, "app", "time"))
    recent = F.coalesce(at >= start, F.lit(False))
    older = events.where(~recent).withColumn("block", F.pmod(F.xxhash64("app_guid", "created_at"), blocks)).join(filters, "block", "left")
    possible = F.coalesce(may_hold("app_guid", "created_at"), F.lit(False))
    reason = F.when(F.col("opens") & is_billable("state"), "opening").when(~F.col("opens"), "presence")
    met = F.col("app_guid").eqNullSafe(F.col("app")) & (at == F.col("time"))
    parts = [
        events.where(recent).withColumn("reason", F.lit("recent")),
        older.where(~possible).select(*events.columns, F.lit(None).cast("string").alias("reason")),
        older.where(possible).select(*events.columns).join(deciding, met, "left").select(*events.columns, reason.alias("reason")),
    ]
    return reduce(DataFrame.unionByName, parts)
