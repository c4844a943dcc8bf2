"""Approximate aggregates: distinct subscribers and quantiles with bounded memory per group.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and
``percentile_approx`` a Greenwald-Khanna summary; both merge partial
sketches across map tasks, so neither needs the group's rows in one place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.timecols import hour_of_day_fixed, local_wallclock

# Relative standard deviation of the distinct-count sketch; at 1% a sketch takes
# some 12 KB per group, and 5% is five deviations away, even for many groups.
DISTINCT_RSD = 0.01
# 1/accuracy is the rank error of a quantile as a share of the group size.
QUANTILE_ACCURACY = 1000


def approx_station_hour_users(sessions: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Per station, local day and hour of session start: exact rows and approximate distinct subscribers."""
    local = local_wallclock("start_ms", tz)
    return (
        sessions.where(F.col("station_id").isNotNull() & F.col("imsi").isNotNull())
        .groupBy("station_id", local.cast("date").alias("day"), F.hour(local).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("imsi", DISTINCT_RSD).alias("n_users_approx"),
        )
    )


def approx_session_length_quantiles(sessions: DataFrame) -> DataFrame:
    """Per station: number of sessions and approximate median and 95th percentile of length in ms."""
    length = F.col("end_ms") - F.col("start_ms")
    q = F.percentile_approx(length, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        sessions.where(F.col("station_id").isNotNull() & F.col("end_ms").isNotNull() & (length >= 0))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q"))
        .select(
            "station_id",
            "n_sessions",
            F.col("_q")[0].cast("long").alias("p50_ms"),
            F.col("_q")[1].cast("long").alias("p95_ms"),
        )
    )


def approx_response_quantiles(sessions: DataFrame, utc_offset_hours: int = 8) -> DataFrame:
    """Per station and hour of day (fixed offset, days pooled): approximate median and 90th percentile of response time."""
    q = F.percentile_approx("response_ms", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        sessions.where(F.col("station_id").isNotNull() & F.col("response_ms").isNotNull())
        .groupBy("station_id", hour_of_day_fixed("start_ms", utc_offset_hours).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_responses"), q.alias("_q"))
        .select(
            "station_id",
            "hour",
            "n_responses",
            F.col("_q")[0].cast("int").alias("p50_response"),
            F.col("_q")[1].cast("int").alias("p90_response"),
        )
    )


# Base-2 logarithm of the number of buckets in a stored sketch: at most 16 KB, and a standard error of 0.8%.
STORED_BUCKETS_LOG2 = 14


def station_hour_sketches(sessions: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """``station_id, day, hour, users``: a mergeable sketch of the subscribers who start a session in each local hour.

    A sketch lists its first subscribers and has a fixed size beyond, so the
    summary stays small however many subscribers an hour has.
    """
    local = local_wallclock("start_ms", tz)
    return (
        sessions.where(F.col("station_id").isNotNull() & F.col("imsi").isNotNull())
        .groupBy("station_id", local.cast("date").alias("day"), F.hour(local).cast("int").alias("hour"))
        .agg(F.hll_sketch_agg("imsi", F.lit(STORED_BUCKETS_LOG2)).alias("users"))
    )


def users_between(summary: DataFrame, from_hour: datetime, to_hour: datetime) -> DataFrame:
    """Approximate distinct subscribers per station from local ``from_hour`` until before ``to_hour``, by merging sketches."""
    for t in (from_hour, to_hour):
        if t.minute or t.second or t.microsecond:
            raise ValueError("a period begins and ends on the full hour")
    hour = F.struct("day", "hour")

    def at(t: datetime) -> Column:
        return F.struct(F.lit(t.date()).alias("day"), F.lit(t.hour).alias("hour"))

    chosen = summary.where((hour >= at(from_hour)) & (hour < at(to_hour)))
    return chosen.groupBy("station_id").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users_approx"))
