"""Channels that a station needs in its busiest hour, by the Erlang B formula."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope import schemas

SLOTS_PER_HOUR = 3_600_000 // schemas.SLOT_MS


def busiest_hours(hourly: DataFrame) -> DataFrame:
    """``station_id, day, hour, user_slots``: each station's hour with the greatest load, the earliest if tied."""
    rank = F.struct("user_slots", -F.unix_date("day"), -F.col("hour"))
    best = hourly.groupBy("station_id").agg(F.max_by(F.struct("day", "hour", "user_slots"), rank).alias("_best"))
    return best.select("station_id", "_best.*")


def fewest_channels(erlangs: Column, max_blocking: float = 0.02) -> Column:
    """The least number of channels, one at least, that block no more than ``max_blocking`` of all calls.

    With more than twice as many channels as erlangs each further one at least
    halves the blocking, so the search has an end for any load.
    """
    if not 0 < max_blocking < 1:
        raise ValueError("max_blocking must lie between 0 and 1")
    enough = F.ceil(2 * erlangs) + F.lit(math.ceil(-math.log2(max_blocking)) + 1)

    def one_more(state: Column, n: Column) -> Column:
        refused = erlangs * state["blocking"]
        more = F.struct((refused / (n + refused)).alias("blocking"), n.alias("channels"))
        return F.when(state["blocking"] > max_blocking, more).otherwise(state)

    none = F.struct(F.lit(1.0).alias("blocking"), F.lit(0).cast("long").alias("channels"))
    return F.aggregate(F.sequence(F.lit(1).cast("long"), enough.cast("long")), none, one_more)["channels"]


def channel_demand(hourly: DataFrame, max_blocking: float = 0.02) -> DataFrame:
    """``station_id, day, hour, erlangs, channels`` from hourly loads: what each station's busiest hour takes."""
    busiest = busiest_hours(hourly).withColumn("erlangs", F.col("user_slots") / F.lit(SLOTS_PER_HOUR))
    return busiest.select("station_id", "day", "hour", "erlangs", fewest_channels(F.col("erlangs"), max_blocking).alias("channels"))
