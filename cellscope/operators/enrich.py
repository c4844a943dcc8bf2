"""Operators that add time columns to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.timecols import floor_div, hour_of_day_fixed, local_wallclock, slot_of

DAY_MS = 86_400_000


def with_hour_of_day(df: DataFrame, utc_offset_hours: int = 8, ms_col: str = "start_ms") -> DataFrame:
    """Add ``hour``: hour of day at a fixed UTC offset."""
    return df.withColumn("hour", hour_of_day_fixed(ms_col, utc_offset_hours))


def with_elapsed_ms(df: DataFrame, origin_ms: int = 1_340_000_000_000, ms_col: str = "start_ms") -> DataFrame:
    """Add ``elapsed_ms``: milliseconds since ``origin_ms``."""
    return df.withColumn("elapsed_ms", F.col(ms_col) - F.lit(origin_ms))


def with_local_time(df: DataFrame, tz: str = schemas.DEFAULT_TZ, ms_col: str = "start_ms") -> DataFrame:
    """Add local ``day``, ``hour`` and ``minute`` of ``ms_col`` in zone ``tz``, independent of the session zone."""
    local = local_wallclock(ms_col, tz)
    return (
        df.withColumn("day", local.cast("date"))
        .withColumn("hour", F.hour(local).cast("int"))
        .withColumn("minute", F.minute(local).cast("int"))
    )


def with_time_slot(df: DataFrame, slot_ms: int = schemas.SLOT_MS, ms_col: str = "start_ms") -> DataFrame:
    """Add ``slot`` and ``slot_in_minute``, the slot's index within its minute (0-5 for 10 s slots)."""
    per_minute = 60_000 // slot_ms
    return df.withColumn("slot", slot_of(ms_col, slot_ms)).withColumn(
        "slot_in_minute", F.pmod(F.col("slot"), F.lit(per_minute)).cast("int")
    )


def with_day_index(
    df: DataFrame, origin_ms: int = 1_345_392_000_000, first_day: int = 20, ms_col: str = "start_ms"
) -> DataFrame:
    """Add ``day_index``: ``first_day`` plus whole days since ``origin_ms`` (2012-08-20 00:00 UTC+8 is day 20)."""
    return df.withColumn("day_index", F.lit(first_day).cast("long") + floor_div(F.col(ms_col) - F.lit(origin_ms), DAY_MS))
