"""Stations that fell silent while the rest of the network went on.

A silence is judged by the starts that other stations saw meanwhile.  In each
hour of the week a station has its usual share of the network's starts, so the
others' starts during a silence, each times that share, give the starts that
are missing.  A quiet night and a day whose log was lost have few starts
anywhere, so they raise no alarm.

The others' starts inside a silence are differences of running counts: one
count runs through the milliseconds of each hour, another through the hours of
each station.  No silence is joined with the starts it spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.timecols import floor_div, local_wallclock
from cellscope.operators.handover import with_next_time
from cellscope.sources.workspace import checkpointed

HOUR_MS = 3_600_000


def station_outages(sessions: DataFrame, min_missed: float = 10, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """``station_id, start_ms, end_ms, n_missed`` of silences in which at least ``min_missed`` starts are missing.

    A silence lies between two successive start times of a station; ``end_ms``
    is null for one that lasts to the end of the data.  Starts are distinct
    (station, subscriber, time); rows without station or subscriber are left
    out.  ``tz`` must differ from UTC by whole hours.
    """
    usable = sessions.where(F.col("station_id").isNotNull() & F.col("imsi").isNotNull() & F.col("start_ms").isNotNull())
    starts = usable.select("station_id", "imsi", "start_ms").distinct()
    times = checkpointed(starts.groupBy("station_id", "start_ms").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", floor_div("start_ms", HOUR_MS)))
    local = local_wallclock(F.col("hour") * HOUR_MS, tz)
    of_week = (F.weekday(local) * 24 + F.hour(local)).alias("of_week")

    # Starts of all stations up to each time within its hour; an hour has 3.6 million times at most.
    in_hour = Window.partitionBy("hour").orderBy("start_ms")
    upto = times.groupBy("hour", "start_ms").agg(F.sum("n").alias("_now")).withColumn("_upto", F.sum("_now").over(in_hour))
    upto = checkpointed(upto.select("start_ms", "_upto", (F.col("_upto") - F.col("_now")).alias("_below")))
    hours = times.groupBy("hour").agg(F.sum("n").alias("_all")).select("hour", "_all", of_week)

    # Each station's usual starts for one start elsewhere, by hour of the week.
    own = times.groupBy("station_id", "hour").agg(F.sum("n").alias("n")).select("station_id", "n", of_week)
    own = own.groupBy("station_id", "of_week").agg(F.sum("n").alias("n"))
    total = hours.groupBy("of_week").agg(F.sum("_all").alias("_total"))
    others = F.col("_total") - F.col("n")
    share = own.join(total, "of_week").where(others > 0).select("station_id", "of_week", (F.col("n") / others).alias("share"))

    # Starts to be expected from each station before each hour, had it never been silent.
    before = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    stations = times.select("station_id").distinct()
    span = times.agg(F.min("hour"), F.max("hour")).first()
    if span[0] is None:
        return times.select("station_id", "start_ms", F.col("start_ms").alias("end_ms"), F.lit(0.0).alias("n_missed"))
    grid = stations.select("station_id", F.explode(F.sequence(*[F.lit(h).cast("long") for h in (span[0], span[1] + 1)])).alias("hour"))
    filled = grid.join(hours.select("hour", "_all"), "hour", "left").select("station_id", "hour", F.coalesce("_all", F.lit(0)).alias("_all"), of_week)
    filled = filled.join(share, ["station_id", "of_week"], "left").fillna(0.0, ["share"])
    expected = checkpointed(filled.withColumn("before", F.coalesce(F.sum(F.col("share") * F.col("_all")).over(before), F.lit(0.0))).select("station_id", "hour", "share", "before"))

    silences = with_next_time(times.select("station_id", "start_ms", "hour"), ["station_id"], "hour")
    silences = silences.withColumn("hour_after", F.coalesce(floor_div("next_ms", HOUR_MS), F.lit(span[1] + 1)))
    begun = expected.select("station_id", "hour", F.col("share").alias("_s0"), F.col("before").alias("_b0"))
    ended = expected.select("station_id", F.col("hour").alias("hour_after"), F.col("share").alias("_s1"), F.col("before").alias("_b1"))
    counted = (
        silences.join(begun, ["station_id", "hour"]).join(ended, ["station_id", "hour_after"])
        .join(upto.select("start_ms", "_upto"), "start_ms")
        .join(upto.select(F.col("start_ms").alias("next_ms"), "_below"), "next_ms", "left")
    )
    missed = F.col("_b1") + F.col("_s1") * F.coalesce("_below", F.lit(0)) - F.col("_b0") - F.col("_s0") * F.col("_upto")
    return counted.select("station_id", "start_ms", F.col("next_ms").alias("end_ms"), missed.alias("n_missed")).where(F.col("n_missed") >= min_missed)
