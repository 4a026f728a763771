"""An event log by month, with snapshots of what each app last ran at fixed dates.

What a window opens with can depend on an app's whole past.  A snapshot holds,
for every app seen before its date, the last events that tell its allocation,
or its last events of any kind if none does (they keep the inventory from
billing it).  A bill then reads one snapshot and the events since, however
long the log.  Snapshots are brought forward from the one before, and events
that arrive late correct those that they precede.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gbhours.functions.billing import is_billable, ntz
from gbhours.operators.window import BillingWindows
from gbhours.session import materialize
from gbhours.sources.bucketed import BucketedTable, by_hash
from gbhours.sources.guids import told_apart
from gbhours.sources.tables import EVENT_COLUMNS, EVENT_DDL

DATE = "%Y%m%dT%H%M%S"


def last_known(events: DataFrame) -> DataFrame:
    """Per snapshot and app, all events at the last time that tells its allocation, or else at its last time.

    Each task first drops what cannot be last, so a busy app sends few rows.
    """
    latest = Window.partitionBy("taken_at", "app_guid").orderBy(is_billable("state").desc(), F.col("created_at").desc())
    ranked = events.withColumn("place", F.rank().over(latest)).where("place = 1")
    return ranked.drop("place").dropDuplicates(["taken_at", "guid"])


def with_arrival(events: DataFrame, deliveries: DataFrame, date: datetime) -> DataFrame:
    """The events, with ``arrived``: whether one of their deliveries came by ``date``.

    Most events arrive soon after they happen.  The guids of all others are
    found from guids and times alone; then only events that may be among them
    are moved to meet them, and not the log.
    """
    happened = F.coalesce(F.col("created_at") <= ntz(date), F.lit(False)).alias("happened")
    came = deliveries.where(F.col("arrived_at") <= ntz(date)).select(F.col("event_guid").alias("guid"), F.lit(True).alias("came")).distinct()
    unusual = events.select("guid", happened).join(came, "guid", "left").where(F.col("happened") != F.coalesce("came", F.lit(False)))
    unusual = materialize(unusual.select("guid", "happened").distinct(), "unusual-arrivals")
    possible, usual = told_apart(events.select("*", happened), unusual, "guid", "happened")
    found = unusual.select(F.col("guid").alias("g"), F.col("happened").alias("h"))
    met = possible.join(found, F.col("guid").eqNullSafe(F.col("g")) & (F.col("happened") == F.col("h")), "left")
    return usual.select(*events.columns, F.col("happened").alias("arrived")).unionByName(
        met.select(*events.columns, (F.col("happened") != F.col("h").isNotNull()).alias("arrived"))
    )


class EventStore:
    """The events and snapshots under ``path``; ``buckets`` are those that a snapshot's apps are dealt into."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.log = BucketedTable(spark, f"{path}/log", EVENT_DDL, F.date_format("created_at", "yyyy-MM"))
        bucket = F.concat_ws("-", F.date_format("taken_at", "yyyyMMdd'T'HHmmss"), by_hash("app_guid", buckets))
        self.snapshots = BucketedTable(spark, f"{path}/snapshots", f"taken_at timestamp_ntz, {EVENT_DDL}", bucket)

    def dates(self) -> list[datetime]:
        """When snapshots were taken."""
        return sorted({datetime.strptime(bucket.split("-")[0], DATE) for bucket in self.snapshots.manifest()})

    def add(self, events: DataFrame, name: str) -> None:
        """Adds events under a name of their own, and to every snapshot that they precede.

        Adding the same name again changes nothing, so a load that failed can
        be repeated.
        """
        self.log.append(events, name, rebalance=False)
        if dates := self.dates():
            later = F.filter(F.array(*map(ntz, dates)), lambda date: date > F.col("created_at"))
            self.snapshots.revise(
                last_known(self.log.read_part(name).select(F.explode(later).alias("taken_at"), *EVENT_COLUMNS)),
                lambda current, late: last_known(current.unionByName(late)),
            )

    def take_snapshot(self, date: datetime) -> None:
        """Stores what each app last ran before ``date``, from the snapshot before it and the events since."""
        before = self.events_since(date).where(F.col("created_at") < ntz(date))
        self.snapshots.revise(last_known(before.withColumn("taken_at", ntz(date))), lambda current, new: new)

    def events_since(self, date: datetime) -> DataFrame:
        """All events from ``date`` on, and those before it that say what was running."""
        taken = max((d for d in self.dates() if d <= date), default=None)
        if taken is None:
            return self.log.read()
        months = [month for month in self.log.manifest() if month >= f"{taken:%Y-%m}"]
        opening = [bucket for bucket in self.snapshots.manifest() if bucket.startswith(taken.strftime(DATE))]
        since = self.log.read(months).where(F.col("created_at") >= ntz(taken))
        return since.unionByName(self.snapshots.read(opening).drop("taken_at"))

    def events_for(self, wins: BillingWindows) -> DataFrame:
        """The events that bill these windows like the whole log."""
        return self.events_since(wins.t_start)
