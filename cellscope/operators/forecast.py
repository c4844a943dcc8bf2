"""Hourly load in the days to come, from a seasonal model of each station.

A station's load follows the hours of the week.  The forecast of an hour is the
mean of the same hour in earlier weeks, in which each week back weighs less by a
fixed factor, drawn towards the station's mean at that hour over all working
days or all weekend days.  The mean over more days is steadier, the hour's own
says more.  How fast weeks fade and how far the hour's own mean counts is
chosen by trying all settings on the last week, forecast from those before.
"""

from __future__ import annotations

import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weight of a week against the one after it, and share of the hour's own mean.
FADING = (1.0, 0.7, 0.4)
OWN_SHARE = (0.0, 0.25, 0.5, 0.75, 1.0)


def hourly_panel(hourly: DataFrame, covered: DataFrame) -> DataFrame:
    """``station_id, day, hour, load`` of every station in all hours of the ``covered`` days; idle hours have 0."""
    first, last = covered.agg(F.min("day"), F.max("day")).first()
    stations = hourly.select("station_id").distinct()
    if first is None:
        return stations.select("station_id", F.lit(None).cast("date").alias("day"), F.lit(0).alias("hour"), F.lit(0.0).alias("load")).limit(0)
    days = stations.select("station_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")).join(F.broadcast(covered), "day", "left_semi")
    hours = days.select("station_id", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    load = F.coalesce(F.col("user_slots"), F.lit(0)).cast("double").alias("load")
    return hours.join(hourly, ["station_id", "day", "hour"], "left").select("station_id", "day", "hour", load)


def _weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def seasonal_means(panel: DataFrame, start: datetime.date) -> DataFrame:
    """Per station, weekday and hour, from the days before ``start``: ``own_i`` and ``kind_i`` for each fading factor.

    ``own`` is the faded mean of the hour of the week, ``kind`` that of the
    hour over all days of its kind, working days or weekend.
    """
    before = panel.where(F.col("day") < F.lit(start))
    age = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    sums = []
    for i, factor in enumerate(FADING):
        weight = F.pow(F.lit(factor), age)
        sums += [F.sum(weight * F.col("load")).alias(f"load_{i}"), F.sum(weight).alias(f"weight_{i}")]
    hours = before.groupBy("station_id", F.weekday("day").alias("weekday"), "hour").agg(*sums)
    alike = Window.partitionBy("station_id", "hour", F.col("weekday") >= 5)
    means = []
    for i in range(len(FADING)):
        load, weight = F.col(f"load_{i}"), F.col(f"weight_{i}")
        means += [(load / weight).alias(f"own_{i}"), (F.sum(load).over(alike) / F.sum(weight).over(alike)).alias(f"kind_{i}")]
    return hours.select("station_id", "weekday", "hour", *means)


def _blend(setting: tuple[int, float]) -> Column:
    i, own = setting
    return F.lit(own) * F.col(f"own_{i}") + F.lit(1 - own) * F.col(f"kind_{i}")


def best_setting(panel: DataFrame, start: datetime.date) -> tuple[int, float]:
    """The fading and own share with the least squared error in the week before ``start``, forecast without it."""
    held_out = start - datetime.timedelta(days=7)
    settings = list(product(range(len(FADING)), OWN_SHARE))
    week = panel.where((F.col("day") >= F.lit(held_out)) & (F.col("day") < F.lit(start))).withColumn("weekday", F.weekday("day"))
    both = week.join(seasonal_means(panel, held_out), ["station_id", "weekday", "hour"])
    errors = both.agg(*[F.avg(F.pow(F.col("load") - _blend(s), F.lit(2))).alias(f"e{n}") for n, s in enumerate(settings)]).first()
    tried = [(e, s) for e, s in zip(errors, settings) if e is not None]
    return min(tried)[1] if tried else (0, 0.5)


def hourly_load_forecast(hourly: DataFrame, covered: DataFrame, start: datetime.date | None = None, days: int = 7) -> DataFrame:
    """``station_id, day, hour, expected_user_slots`` for ``days`` days from ``start``.

    ``covered`` lists the days with a complete log: an hour without load there
    counts as 0, and days it leaves out count as unknown.  ``start`` is the day
    after the last of them unless given; later days are then not looked at.
    An hour of the week that was never covered has the mean of its kind of day.
    """
    panel = hourly_panel(hourly, covered)
    if start is None:
        last = covered.agg(F.max("day")).first()[0]
        start = (last or datetime.date(1970, 1, 1)) + datetime.timedelta(days=1)
    setting = best_setting(panel, start)
    means = seasonal_means(panel, start)
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add(F.lit(start), n))).alias("day")
    hours = means.select("station_id", "hour").distinct().select("station_id", "hour", ahead)
    # Where the weekday itself was never covered, any day of its kind gives the mean.
    of_kind = means.groupBy("station_id", "hour", (F.col("weekday") >= 5).alias("weekend")).agg(F.first(f"kind_{setting[0]}").alias("_kind"))
    placed = hours.withColumn("weekday", F.weekday("day")).withColumn("weekend", _weekend(F.col("day")))
    found = placed.join(means.withColumn("_own", _blend(setting)).select("station_id", "hour", "weekday", "_own"), ["station_id", "hour", "weekday"], "left")
    found = found.join(of_kind, ["station_id", "hour", "weekend"], "left")
    return found.select("station_id", "day", "hour", F.coalesce("_own", "_kind", F.lit(0.0)).alias("expected_user_slots"))
