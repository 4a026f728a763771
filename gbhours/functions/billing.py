"""Scalar billing expressions: billable states, tiers, seconds and rounding."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# States that carry an allocation; every other state (staging, tasks,
# crashes, NULL) is ignored by the billing rules.
BILLABLE_STATES = ("STARTED", "STOPPED")

# Instance-size tiers by memory per instance in MB, upper bounds inclusive;
# anything above the last bound (and NULL memory) is the top tier.
TIER_BOUNDS = ((512, "0GB-0.5GB"), (1024, "0.5GB-1GB"), (2048, "1GB-2GB"))
TOP_TIER = "2GB+"
TIER_LABELS = tuple(label for _, label in TIER_BOUNDS) + (TOP_TIER,)

# 3600 seconds per hour times 1024 MB per GB.
MB_SECONDS_PER_GB_HOUR = 3686400


def ntz(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def is_billable(col: Column | str) -> Column:
    """True when the state is exactly STARTED or STOPPED; NULL counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*BILLABLE_STATES), F.lit(False))


def zero_if_stopped(state: str, count: str) -> Column:
    """Instance count with a STOPPED side counted as zero instances."""
    return F.when(F.col(state) == "STOPPED", F.lit(0)).otherwise(F.col(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end as DECIMAL(18,6), both TIMESTAMP_NTZ; the session's time zone plays no part."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end, both TIMESTAMP_NTZ."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor(seconds_between(start, end)).cast("bigint")


def hour_of(ts: Column) -> Column:
    """The full hour that a TIMESTAMP_NTZ lies in; the session's time zone plays no part."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def tier_of(memory: Column | str) -> Column:
    """Instance-size tier of a memory-per-instance value; NULL lands in the top tier."""
    m = F.col(memory) if isinstance(memory, str) else memory
    expr = None
    for bound, label in TIER_BOUNDS:
        expr = F.when(m <= bound, F.lit(label)) if expr is None else expr.when(m <= bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_TIER))


def exact_mb_seconds(memory: str, count: str, dt: str) -> Column:
    """memory x instances x seconds as an exact decimal (NULL when any factor is NULL)."""
    product = F.col(memory).cast("bigint") * F.col(count).cast("bigint") * F.col(dt).cast("bigint")
    return product.cast("decimal(28,0)")


def round_gb_hours(mb_seconds: Column) -> Column:
    """GB-hours rounded half away from zero to hundredths, computed exactly.

    The sum is narrowed to DECIMAL(28,0) so the division keeps eight
    decimal places; with a divisor of 3686400 no quotient lies within
    1e-8 of a rounding midpoint without being on it, so rounding the
    eight-place quotient equals rounding the exact one.
    """
    q = mb_seconds.cast("decimal(28,0)") / F.lit(MB_SECONDS_PER_GB_HOUR).cast("decimal(7,0)")
    return F.round(q, 2).cast("decimal(38,2)")


def gb_hours_double(mb_seconds: Column) -> Column:
    """Unrounded GB-hours as a double."""
    return mb_seconds.cast("double") / F.lit(float(MB_SECONDS_PER_GB_HOUR))
