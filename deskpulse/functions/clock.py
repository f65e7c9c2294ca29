"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values that never consults a
time zone, so a session zone with daylight-saving time changes nothing."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)
_ID_SPAN = decimal.Decimal(1 << 64)
_ID_OFFSET = decimal.Decimal(1 << 63)
_NO_TIME = -(1 << 40)  # before any real timestamp, in seconds


def wall_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts``, read off its fields."""
    days = F.datediff(F.to_date(ts), F.lit(EPOCH)).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end`` (negative when earlier)."""
    return wall_seconds(end) - wall_seconds(start)


def whole_seconds(ts: Column) -> Column:
    """``ts`` with its fraction of a second cut off."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1_000_000)), ts)


def order_key(created_at: Column, ticket_id: Column) -> Column:
    """``(created_at, ticket_id)``, a null time first, as one ``decimal(38,0)``
    that sorts the same way: the time in seconds above the 64 bits of the id.

    A single numeric key keeps ``min``/``max`` in Spark's hash aggregate,
    where a struct would force a sort-based aggregate.
    """
    seconds = F.coalesce(wall_seconds(created_at), F.lit(_NO_TIME)).cast("decimal(38,0)")
    shifted_id = ticket_id.cast("decimal(38,0)") + F.lit(_ID_OFFSET)
    return (seconds * F.lit(_ID_SPAN) + shifted_id).cast("decimal(38,0)")


def key_ticket_id(key: Column) -> Column:
    """The ticket id held in an ``order_key``."""
    return (F.pmod(key, F.lit(_ID_SPAN)) - F.lit(_ID_OFFSET)).cast("long")
