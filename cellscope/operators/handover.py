"""Movement between neighbouring stations, found through a grid instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.geo import earth_cell, haversine_km


def station_positions(sightings: DataFrame) -> DataFrame:
    """``station_id, lon, lat``: the position most sightings carry; ties go to the least lon, then lat."""
    counts = sightings.groupBy("station_id", "lon", "lat").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct(-F.col("_n"), F.col("lon").alias("lon"), F.col("lat").alias("lat")))
    return counts.groupBy("station_id").agg(best.alias("_p")).select("station_id", "_p.lon", "_p.lat")


def near_pairs(positions: DataFrame, max_km: float) -> DataFrame:
    """Ordered pairs of different stations at most ``max_km`` apart: ``src, dst, distance_km``.

    Each station is looked up in its own grid cell and those that touch it.
    """
    cell = earth_cell("lon", "lat", max_km)
    placed = positions.select("station_id", "lon", "lat", *[c.alias(f"c{i}") for i, c in enumerate(cell)])
    around = placed.select(F.col("station_id").alias("src"), F.col("lon").alias("_lon"), F.col("lat").alias("_lat"), "c0", "c1", "c2")
    for c in ("c0", "c1", "c2"):
        around = around.withColumn(c, F.explode(F.array(*[F.col(c) + step for step in (-1, 0, 1)])))
    distance = haversine_km("_lon", "_lat", "lon", "lat")
    pairs = around.join(placed.withColumnRenamed("station_id", "dst"), ["c0", "c1", "c2"]).where("src != dst")
    return pairs.select("src", "dst", distance.alias("distance_km")).where(F.col("distance_km") <= F.lit(max_km))


def neighbour_handover(sightings: DataFrame, hops: DataFrame, max_km: float = 1.0, max_gap_ms: int = 60_000) -> DataFrame:
    """``src, dst, distance_km, n_moves`` of all ordered pairs of near stations, those without moves too.

    Takes distinct sightings and their hops.  A hop is a move if its sightings
    lie at most ``max_gap_ms`` apart.
    """
    moves = hops.where((F.col("src") != F.col("dst")) & (F.col("dst_ms") - F.col("src_ms") <= max_gap_ms))
    counts = moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_moves"))
    return near_pairs(station_positions(sightings), max_km).join(counts, ["src", "dst"], "left").fillna(0, ["n_moves"])


def with_next_time(times: DataFrame, keys: list[str], bucket: str, time: str = "start_ms") -> DataFrame:
    """Adds ``next_ms``, the key's next later time, to distinct ``times``; null for its last.

    Times are followed inside buckets, and a summary of a row for each bucket
    gives the first time of the next one, so no task holds all times of a key.
    """
    inside = Window.partitionBy(*keys, bucket).orderBy(time)
    ends = times.groupBy(*keys, bucket).agg(F.min(time).alias("_first"))
    following = ends.withColumn("_later", F.lead("_first").over(Window.partitionBy(*keys).orderBy(bucket))).drop("_first")
    return (
        times.withColumn("_next", F.lead(time).over(inside)).join(following, [*keys, bucket])
        .withColumn("next_ms", F.coalesce("_next", "_later")).drop("_next", "_later")
    )
