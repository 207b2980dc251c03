"""Arithmetic on TIMESTAMP_NTZ values that is independent of the session time zone.

Spark's ``date_trunc``, ``unix_timestamp`` and casts to ``timestamp`` use the session time zone,
so they shift timestamps that fall in a daylight-saving gap. These functions do not.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def time_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return ``end - start`` in whole units, rounded down."""
    micros = F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))
    if unit == MICROSECOND:
        return micros
    unit_micros = F.lit(unit // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)


def slot_index(
    timestamp: Column, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the time slot containing ``timestamp``. Slot 0 starts at ``origin``."""
    return elapsed(time_literal(origin), timestamp, duration)


def slot_start(slot: Column, duration: timedelta, origin: datetime = EPOCH) -> Column:
    """Return the start time of a slot numbered by ``slot_index``."""
    micros = slot.cast("bigint") * (duration // MICROSECOND)
    return F.timestamp_add("MICROSECOND", micros, time_literal(origin))


def start_of_hour(timestamp: Column) -> Column:
    return slot_start(slot_index(timestamp, HOUR), HOUR)


def is_weekend(timestamp: Column) -> Column:
    return F.weekday(timestamp.cast("date")) >= 5


def to_instant(timestamp: Column) -> Column:
    """Convert TIMESTAMP_NTZ to TIMESTAMP, assuming UTC. Watermarks only accept TIMESTAMP."""
    return F.timestamp_micros(slot_index(timestamp, MICROSECOND))


def from_instant(instant: Column) -> Column:
    """Convert TIMESTAMP to TIMESTAMP_NTZ in UTC, the inverse of ``to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), time_literal(EPOCH))


def utc_time(instant: str) -> str:
    """Return the SQL expression equivalent to ``from_instant``."""
    return (
        f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01')"
    )
