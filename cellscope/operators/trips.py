"""Trips between the stations where subscribers stop, as opposed to those they pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.timecols import local_hour
from cellscope.operators.mobility import BUCKET, DEFAULT_BUCKET_MS, SIGHTING_COLUMNS, distinct_sightings, in_bucket, station_hops


def stops(sightings: DataFrame, min_stop_ms: int = 900_000) -> DataFrame:
    """``imsi, station_id, start_ms, end_ms``: unbroken runs at one station that last ``min_stop_ms`` or longer.

    Takes distinct sightings.  Of an hour's sightings only those that can
    begin or end a stop, or that part two stops, are paired.  So the stretches
    that are joined to stops are few per hour, however many sightings a
    subscriber has.
    """
    if min_stop_ms <= 0:
        raise ValueError("a stop must last longer than an instant")
    hops = station_hops(_edges_of_runs(sightings, min_stop_ms))
    stretches = hops.where(F.col("src") == F.col("dst")).select("imsi", F.col("src").alias("station_id"), "src_ms", "dst_ms")
    # Stretches of one run touch: each begins where the one before it ends.
    in_time = Window.partitionBy("imsi").orderBy("src_ms", "station_id", "dst_ms")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    goes_on = (F.lag("dst_ms").over(in_time) == F.col("src_ms")) & (F.lag("station_id").over(in_time) == F.col("station_id"))
    followed = (F.lead("src_ms").over(in_time) == F.col("dst_ms")) & (F.lead("station_id").over(in_time) == F.col("station_id"))
    marked = stretches.withColumn("_begun", F.when(goes_on, None).otherwise(F.col("src_ms"))).withColumn("_last", F.when(followed, False).otherwise(True))
    runs = marked.withColumn("start_ms", F.max("_begun").over(so_far)).where("_last")
    return runs.where(F.col("dst_ms") - F.col("start_ms") >= min_stop_ms).select("imsi", "station_id", "start_ms", F.col("dst_ms").alias("end_ms"))


def _edges_of_runs(sightings: DataFrame, min_stop_ms: int) -> DataFrame:
    """The first sighting of each run at one station within an hour, and the last one of runs that may be part of a stop.

    Those are runs of ``min_stop_ms`` or longer, and the first and the last
    run of the hour, which may go on in another hour.
    """
    if BUCKET not in sightings.columns:
        sightings = distinct_sightings(sightings, bucket_ms=DEFAULT_BUCKET_MS)
    order = in_bucket()
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("station_id").over(order)
    marked = sightings.select(
        "*",
        (~F.lag("station_id").over(order).eqNullSafe(F.col("station_id"))).alias("_begins"),
        (~following.eqNullSafe(F.col("station_id"))).alias("_ends"),
        following.isNull().alias("_closes"),
    )
    begun = F.when(F.col("_begins"), F.col("start_ms"))
    numbered = marked.withColumn("_since", F.max(begun).over(so_far)).withColumn("_run", F.count(begun).over(so_far))
    may_stop = F.col("_closes") | (F.col("_run") == 1) | (F.col("start_ms") - F.col("_since") >= min_stop_ms)
    return numbered.where(F.col("_begins") | (F.col("_ends") & may_stop)).select(*SIGHTING_COLUMNS, BUCKET)


def trips(stopped: DataFrame, max_trip_ms: int = 14_400_000) -> DataFrame:
    """``imsi, origin, destination, departure_ms, arrival_ms`` between successive stops at different stations.

    A subscriber's stops are few however many sightings they have, since each
    takes its least duration.  Trips over ``max_trip_ms`` are left out.
    """
    in_time = Window.partitionBy("imsi").orderBy("start_ms")
    paired = stopped.select(
        "imsi",
        F.col("station_id").alias("origin"),
        F.lead("station_id").over(in_time).alias("destination"),
        F.col("end_ms").alias("departure_ms"),
        F.lead("start_ms").over(in_time).alias("arrival_ms"),
    )
    return paired.where((F.col("origin") != F.col("destination")) & (F.col("arrival_ms") - F.col("departure_ms") <= max_trip_ms))


def trip_matrix(found: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Trips, subscribers and mean duration per origin, destination and local hour of departure."""
    # Summed per subscriber first: their number is then a plain count.
    own = found.groupBy("origin", "destination", local_hour("departure_ms", tz).alias("hour"), "imsi").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("arrival_ms") - F.col("departure_ms")).alias("ms")
    )
    return own.groupBy("origin", "destination", "hour").agg(
        F.sum("n").alias("n_trips"), F.count(F.lit(1)).alias("n_users"), (F.sum("ms") / F.sum("n")).alias("mean_trip_ms")
    )
