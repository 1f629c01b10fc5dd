"""Column expressions for days, arrival batches and windows.

Times are handled as integer microseconds or milliseconds since the epoch so
that results do not depend on the session time zone and stay exact.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Instants outside years 0001-9999 have no yyyy-MM-dd rendering; their day is null.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(instant: str | datetime) -> int:
    """Epoch microseconds of an ISO-8601 instant such as '2026-03-02T00:00:00Z'."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def parse_duration_micros(duration: str | int | float) -> int:
    """Microseconds of a duration given as seconds or as '3 seconds', '12 s', '500 ms'."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    number, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower() or "s"
    scale = {
        "us": 1, "microsecond": 1, "microseconds": 1,
        "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
        "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
        "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
        "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    }[unit]
    return int(round(float(number) * scale))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor division of a bigint column by a positive constant, as bigint.

    ``value - pmod(value, divisor)`` is an exact multiple of the divisor, so the
    quotient is exact for magnitudes below 2**53 (about 285 years in microseconds).
    """
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    v = _col(value).cast("long")
    d = F.lit(divisor).cast("long")
    return ((v - F.pmod(v, d)) / d).cast("long")


def interval_index(ts: Column | str, origin: str | datetime, interval: str | int | float) -> Column:
    """Index of the fixed-length interval holding timestamp ``ts``.

    ``floor((ts - origin) / interval)``: an instant on a boundary belongs to the
    later interval, and instants before the origin get negative indexes.
    """
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    return floor_div(micros - F.lit(to_micros(origin)), parse_duration_micros(interval))


def click_day(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Calendar day 'yyyy-MM-dd' of an epoch-millisecond instant in the zone ``tz``.

    UTC uses integer arithmetic, independent of the session time zone. Other zones
    convert the UTC wall-clock time with ``convert_timezone``.
    """
    col = _col(ts_ms)
    in_range = col.between(_MIN_MS, _MAX_MS)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        days = F.floor(col / F.lit(MS_PER_DAY)).cast("int")
        day = F.date_from_unix_date(days)
    else:
        utc_wall = F.timestamp_add(
            "MILLISECOND", col, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        )
        day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))
    return F.when(in_range, F.date_format(day, "yyyy-MM-dd"))


def window_end_micros(index: Column, origin: str | datetime, step: str | int | float) -> Column:
    """Timestamp at the end of step ``index + 1`` counted from ``origin``."""
    step_us = parse_duration_micros(step)
    return F.timestamp_micros(F.lit(to_micros(origin)) + (index + 1) * F.lit(step_us))
