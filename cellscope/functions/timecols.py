"""Time arithmetic on epoch-millisecond columns.

All bucket arithmetic is exact integer arithmetic with a floor (not
truncating) division, so instants before 1970 also land in the right bucket.
Local calendar fields come from ``convert_timezone`` applied to a
``TIMESTAMP_NTZ`` value, which never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Instants with a calendar day of the years 1 to 9999 in every time zone.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Exact ``floor(c / n)`` for a LONG column and a positive integer ``n``."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def slot_of(ms, slot_ms: int) -> Column:
    """Index of the ``slot_ms``-wide time slot holding instant ``ms``."""
    return floor_div(ms, slot_ms)


def hour_of_day_fixed(ms, utc_offset_hours: int = 8) -> Column:
    """Hour of day at a fixed UTC offset: ``(floor(ms / 3600000) + offset) mod 24``."""
    return F.pmod(floor_div(ms, 3_600_000) + F.lit(utc_offset_hours), F.lit(24)).cast("int")


def has_day(ms) -> Column:
    """Whether an instant has a calendar day; corrupt times, such as microseconds taken for milliseconds, have none."""
    return _col(ms).between(F.lit(FIRST_MS), F.lit(LAST_MS))


def utc_ntz(ms) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ``; null where there is no calendar day."""
    return F.timestamp_add("MILLISECOND", F.when(has_day(ms), _col(ms)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wallclock(ms, tz: str) -> Column:
    """Wall-clock time of instant ``ms`` in zone ``tz`` as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz(ms))


def local_day(ms, tz: str) -> Column:
    return local_wallclock(ms, tz).cast("date")


def local_hour(ms, tz: str) -> Column:
    return F.hour(local_wallclock(ms, tz)).cast("int")


def local_minute(ms, tz: str) -> Column:
    return F.minute(local_wallclock(ms, tz)).cast("int")
