"""Billing windows.

A report covers one or more consecutive half-open windows
``[s_0, s_1), [s_1, s_2), ..., [s_{K-1}, s_K)``.  Windows are parameters,
never data: they are resolved on the driver into literals, so Catalyst
folds them into constants and the time bounds reach the Parquet scan.

Every event falls into one *bucket*: ``-1`` before ``s_0``, ``w`` inside
window ``w`` and ``K`` at or after ``s_K``.  The multi-window engine uses
buckets to find, for every window at once, the events that decide an app's
opening allocation, so K windows cost one pass over the log instead of K.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import ntz

DEFAULT_END = datetime(2026, 3, 15)

#: With more windows, comparisons nested in the generated code would make it too long to be compiled.
NESTED_BOUNDS = 32


@dataclass(frozen=True)
class Length:
    """A calendar interval: months first, then days, then seconds."""

    months: int = 0
    days: int = 0
    seconds: float = 0.0


def add_months(ts: datetime, months: int) -> datetime:
    """Calendar month arithmetic; the day is clamped to the target month's length."""
    total = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def default_end(now: datetime) -> datetime:
    """The 15th of the current month at 00:00, even when it lies ahead of now."""
    return datetime(now.year, now.month, 1) + timedelta(days=14)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def subtract(end: datetime, length: Length) -> datetime:
    start = add_months(end, -length.months)
    return start - timedelta(days=length.days, seconds=length.seconds)


def _constants(texts: Iterable[str], dtype: str) -> Column:
    """An array of constants as one short expression; hundreds of them side by side would hold up the optimizer."""
    return F.split(F.lit(",".join(texts)), ",").cast(f"array<{dtype}>")


@dataclass(frozen=True)
class BillingWindows:
    """Consecutive billing windows given by their ``K + 1`` sorted boundaries."""

    bounds: tuple[datetime, ...]

    def __post_init__(self):
        if len(self.bounds) < 2:
            raise ValueError("at least one window (two boundaries) is needed")
        if any(b <= a for a, b in zip(self.bounds, self.bounds[1:])):
            raise ValueError("window boundaries must be strictly increasing")

    # ---- construction -------------------------------------------------
    @classmethod
    def single(cls, start: datetime, end: datetime) -> "BillingWindows":
        return cls((start, end))

    @classmethod
    def resolve(
        cls, end: datetime | None = None, length: Length | None = None, now: datetime | None = None
    ) -> "BillingWindows":
        """One window ending at ``end`` (default: the 15th of ``now``'s month)."""
        t_end = end if end is not None else default_end(now or utc_now())
        return cls.single(subtract(t_end, length or Length(months=1)), t_end)

    @classmethod
    def monthly(cls, last_end: datetime = DEFAULT_END, count: int = 5) -> "BillingWindows":
        """``count`` consecutive calendar months ending at ``last_end``."""
        return cls(tuple(add_months(last_end, -k) for k in range(count, -1, -1)))

    @classmethod
    def daily(cls, first_day: date, end_day: date) -> "BillingWindows":
        """One window per calendar day in ``[first_day, end_day)``."""
        n = (end_day - first_day).days
        base = datetime(first_day.year, first_day.month, first_day.day)
        return cls(tuple(base + timedelta(days=i) for i in range(n + 1)))

    # ---- driver-side values ---------------------------------------------
    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    @property
    def t_start(self) -> datetime:
        return self.bounds[0]

    @property
    def t_end(self) -> datetime:
        return self.bounds[-1]

    def interval_seconds(self, w: int) -> int:
        return int((self.bounds[w + 1] - self.bounds[w]).total_seconds() // 1)

    # ---- column expressions ---------------------------------------------
    def bounds_array(self) -> Column:
        return _constants((b.isoformat(" ") for b in self.bounds), "timestamp_ntz")

    def bucket(self, ts: Column) -> Column:
        """Bucket of a timestamp: -1 before the first window, K at or after the last end.

        The boundaries are searched by halving, so that an event costs the
        logarithm of their number.
        """
        if self.count < NESTED_BOUNDS:
            return self._nested(ts, 0, len(self.bounds))
        bounds = self.bounds_array()
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(self.bounds).bit_length()))])

        def halve(passed: Column, step: Column) -> Column:
            return F.when(F.get(bounds, passed + step - 1) <= ts, passed + step).otherwise(passed)

        return F.when(ts.isNotNull(), F.aggregate(steps, F.lit(0), halve) - 1)

    def _nested(self, ts: Column, low: int, high: int) -> Column:
        """The bucket as nested comparisons, when between ``low`` and ``high`` boundaries have passed."""
        if low == high:
            return F.lit(low - 1)
        middle = (low + high) // 2
        later = self._nested(ts, middle + 1, high)
        return F.when(ts < ntz(self.bounds[middle]), self._nested(ts, low, middle)).when(ts.isNotNull(), later)

    def start_of(self, w: Column) -> Column:
        if self.count == 1:
            return ntz(self.bounds[0])
        return F.element_at(self.bounds_array(), w + 1)

    def end_of(self, w: Column) -> Column:
        if self.count == 1:
            return ntz(self.bounds[1])
        return F.element_at(self.bounds_array(), w + 2)

    def bucket_start(self, b: Column) -> Column:
        """Start of bucket ``b`` for ``0 <= b <= K`` (``s_b``)."""
        if self.count == 1:
            return F.when(b == 0, ntz(self.bounds[0])).otherwise(ntz(self.bounds[1]))
        return F.element_at(self.bounds_array(), b + 1)

    def interval_of(self, w: Column) -> Column:
        if self.count == 1:
            return F.lit(self.interval_seconds(0)).cast("bigint")
        return F.element_at(_constants((str(self.interval_seconds(i)) for i in range(self.count)), "bigint"), w + 1)

    def in_range(self, ts: Column) -> Column:
        """``s_0 <= ts < s_K`` as two literal comparisons that push down to Parquet."""
        return (ts >= ntz(self.t_start)) & (ts < ntz(self.t_end))


DEFAULT_WINDOW = BillingWindows.single(datetime(2026, 2, 15), DEFAULT_END)


def report_window(events: DataFrame, wins: BillingWindows) -> DataFrame:
    """The resolved window with the number of events inside it (repeated rows each count)."""
    counted = events.where(wins.in_range(F.col("created_at"))).agg(F.count(F.lit(1)).alias("events_in_window"))
    return counted.select(
        ntz(wins.t_start).alias("t_start"),
        ntz(wins.t_end).alias("t_end"),
        F.lit(int((wins.t_end - wins.t_start).total_seconds() // 1)).cast("bigint").alias("t_interval"),
        F.col("events_in_window"),
    )
