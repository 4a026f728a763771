"""Skew-safe neighbours and running sums along time, per key.

A plain ``lag`` / ``lead`` / running ``sum`` over ``Window.partitionBy(key)``
puts every row of a key into one task; with one app holding a tenth of the
log that task would be a tenth of the job.  Here the time axis is cut into
day buckets: the window runs per (key, day), and the value that crosses a
day boundary comes from a small per-(key, day) summary whose own window is
over at most one row per day of history.  The result equals the unbucketed
window; the hot key is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DAY = "_day"


def _day(ts: str) -> Column:
    return F.to_date(F.col(ts))


def dealt_by_day(df: DataFrame, key: str, ts: str) -> DataFrame:
    """The rows with their day as ``_day``, those of a key and day in one task; what follows need not move them again."""
    # The day is added last, so that Spark drops a repartition that comes right before this one.
    return df.repartition(F.col(key), _day(ts)).withColumn(DAY, _day(ts))


def with_neighbour(df: DataFrame, key: str, ts: str, payload: str, direction: str) -> DataFrame:
    """Add ``<direction>_ts`` and ``<direction>_<payload>`` from the neighbouring row of the same key.

    ``df`` must have one row per (key, ts), and may come from
    :func:`dealt_by_day`; ``direction`` is ``prev`` (the greatest earlier ts)
    or ``next`` (the least later ts).  NULL when the row is the key's first
    (last).  Only the row of each day that faces the neighbouring day looks
    beyond its own.
    """
    def towards(name: str) -> Column:
        return F.col(name).desc() if direction == "prev" else F.col(name).asc()

    here = F.struct(F.col(ts).alias("t"), F.col(payload).alias("v"))
    in_day = Window.partitionBy(key, DAY).orderBy(towards(ts))
    rows = df if DAY in df.columns else df.withColumn(DAY, _day(ts))
    rows = rows.withColumn("_near", F.lead(here).over(in_day)).withColumn("_edge", F.first(here).over(in_day))
    across = Window.partitionBy(key).orderBy(towards(DAY))
    next_day = F.when(F.col(key).isNotNull() & F.col(DAY).isNotNull(), F.lead("_edge").over(across))
    linked = rows.where("_near IS NOT NULL").unionByName(rows.where("_near IS NULL").withColumn("_near", next_day))
    return linked.select(
        *[c for c in df.columns if c != DAY],
        F.col("_near.t").alias(f"{direction}_{ts}"),
        F.col("_near.v").alias(f"{direction}_{payload}"),
    )


def latest_mark(df: DataFrame, key: str, ts: str, mark: str, out: str) -> DataFrame:
    """Add ``out`` = the greatest ``mark`` of the key's rows with time <= ts; NULL marks do not count."""
    day = "_day"
    rows = df.withColumn(day, _day(ts))
    in_day = Window.partitionBy(key, day).orderBy(ts).rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in_day", F.max(mark).over(in_day))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carried = df.withColumn(day, _day(ts)).groupBy(key, day).agg(F.max(mark).alias("_last"))
    carried = carried.select(key, day, F.max("_last").over(before).alias("_carried"))
    return rows.join(carried, [key, day]).select(*df.columns, F.coalesce("_in_day", "_carried").alias(out))
