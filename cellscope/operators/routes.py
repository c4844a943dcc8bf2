"""Routes that many subscribers travelled, grown station by station.

A route can only be frequent if the routes without its last and without its
first station are.  So routes of n + 1 stations are looked for only where two
frequent routes of n stations overlap, and the search ends by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators.mobility import station_hops
from cellscope.operators.ordering import global_rank
from cellscope.operators.spreading import tasks_for
from cellscope.sources.workspace import checkpointed

#: Sightings of a subscriber in so long a time are paired in one task.
BUCKET_MS = 4 * 3_600_000


def visit_steps(sightings: DataFrame, max_gap_ms: int) -> DataFrame:
    """Each move between successive visits: ``imsi, at, src, dst``.

    Successive sightings at one station are a visit; a silence of over
    ``max_gap_ms`` ends the visit, and no step leads across it.  ``at`` numbers
    the steps: the step that a subscriber takes from where another one ended
    has the next number.  Repeated sightings change nothing.
    """
    # Sightings at one time and station are one visit wherever the station is placed.
    seen = sightings.select("imsi", "start_ms", "station_id", F.lit(0.0).alias("lon"), F.lit(0.0).alias("lat"))
    hops = station_hops(seen, bucket_ms=BUCKET_MS, tasks=tasks_for(sightings))
    silent = F.col("dst_ms") - F.col("src_ms") > max_gap_ms
    # A silence takes a number too, which parts the steps before and after it.
    begins = hops.where((F.col("src") != F.col("dst")) | silent).select("imsi", "dst_ms", "src", "dst", silent.alias("_silent"))
    numbered = global_rank(begins, [F.col("imsi"), F.col("dst_ms"), F.col("dst")], "at", "long")
    return numbered.where(~F.col("_silent")).select("imsi", "at", "src", "dst")


def _travelled(places: DataFrame, min_users: int) -> DataFrame:
    """The places of routes that ``min_users`` subscribers travelled, with their number as ``n_users``."""
    route = Window.partitionBy("route")
    by_user = route.orderBy("imsi")
    other = F.when(F.col("imsi") == F.lag("imsi").over(by_user), 0).otherwise(1)
    counted = places.withColumn("_new", other).withColumn("n_users", F.sum("_new").over(route)).drop("_new")
    return counted.where(F.col("n_users") >= min_users)


def frequent_routes(sightings: DataFrame, min_users: int = 5, max_gap_ms: int = 4 * 3_600_000) -> DataFrame:
    """``route, n_users``: lists of three or more successive stations that ``min_users`` subscribers travelled.

    A subscriber counts once however often they took a route; the reverse is
    another route.  Repeated sightings change nothing.
    """
    places = visit_steps(sightings, max_gap_ms).select("imsi", "at", F.array("src", "dst").alias("route"))
    found = None
    while True:
        kept = checkpointed(_travelled(places, min_users))
        frequent = kept.select("route", "n_users").distinct()
        if found is None:
            found = frequent.limit(0)
        elif kept.isEmpty():
            return found
        else:
            found = found.unionByName(frequent)
        later = kept.select("imsi", (F.col("at") - 1).alias("at"), F.element_at("route", -1).alias("_last"))
        places = kept.join(later, ["imsi", "at"]).select("imsi", "at", F.concat("route", F.array("_last")).alias("route"))
