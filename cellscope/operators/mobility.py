"""Mobility: subscribers' consecutive sightings paired into hops, and the station graph.

A sighting is a session reduced to its start and place.  Each subscriber's
distinct sightings in the city box, ordered by (start, station, lon, lat),
are paired with the next one; each pair is a hop.  Hops are counted per
directed (src, dst, distance) edge and weighted by hops per metre.

Skew.  Pairing with one window per subscriber would put a very active
subscriber (a test probe, say, with a few percent of all rows) into one task.
Instead sightings are paired inside (subscriber, time bucket) partitions, and
the hop that crosses from one bucket to the subscriber's next non-empty bucket
is found from a one-row-per-bucket summary (first and last sighting), taken
from the same sorted window pass.  The
result is exactly the per-subscriber pairing, but no task holds more than one
bucket of one subscriber, and the summary table is at most one row per bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.geo import hop_distance_km, in_box
from cellscope.functions.timecols import floor_div, local_wallclock
from cellscope.sources.workspace import checkpointed

SIGHTING_COLUMNS = ["imsi", "start_ms", "station_id", "lon", "lat"]
HOP_COLUMNS = ["imsi", "src_ms", "src", "src_lon", "src_lat", "dst_ms", "dst", "dst_lon", "dst_lat"]
DEFAULT_BUCKET_MS = 3_600_000
#: Number of the time bucket that a sighting lies in.
BUCKET = "bucket"


def region_sightings(sessions: DataFrame, box=schemas.CITY_BOX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with subscriber, station and a position inside ``box``, projected to sightings.

    The end time is not needed, so rows with a NULL or reversed end are kept.
    Repeats stay.
    """
    return sessions.where(
        F.col("imsi").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("start_ms").isNotNull()
        & in_box("lon", "lat", box)
    ).select(*keep, *SIGHTING_COLUMNS)


def in_bucket(keep: tuple[str, ...] = ()) -> WindowSpec:
    """A subscriber's sightings of one time bucket, in the order in which they are paired."""
    return Window.partitionBy(*keep, "imsi", BUCKET).orderBy(*SIGHTING_COLUMNS[1:])


def distinct_sightings(sightings: DataFrame, keep: tuple[str, ...] = (), bucket_ms: int | None = None) -> DataFrame:
    """Sightings with exact repeats of (imsi, start, station, lon, lat) removed.

    With ``bucket_ms`` they come sorted by subscriber and time bucket, whose
    number is added as ``bucket``.  ``station_hops`` then pairs them where they
    are, so that sightings are shuffled and sorted once, not twice.
    """
    seen = sightings.select(*keep, *SIGHTING_COLUMNS)
    if bucket_ms is None:
        return seen.distinct()
    # An exact repeat has the rank of the first one, but a later row number.
    order = in_bucket(keep)
    numbered = seen.withColumn(BUCKET, floor_div("start_ms", bucket_ms)).withColumn("_first", F.row_number().over(order) == F.rank().over(order))
    return numbered.where("_first").drop("_first")


def _as_hops(paired: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Hops from each sighting to the one beside it in the ``_next_`` columns."""
    ends = [f"{side}{c}" for side in ("", "_next_") for c in SIGHTING_COLUMNS[1:]]
    return paired.select(*keep, "imsi", *(F.col(c).alias(name) for c, name in zip(ends, HOP_COLUMNS[1:])))


def station_hops(
    sightings: DataFrame,
    self_loops: bool = True,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    keep: tuple[str, ...] = (),
    tasks: int | None = None,
    last: bool = False,
) -> DataFrame:
    """Pair each distinct sighting with the subscriber's next one.

    Input must already be de-duplicated (``distinct_sightings``); time buckets
    that it comes with are used instead of ``bucket_ms``.  The order
    is (start_ms, station_id, lon, lat), so ties in time go by station.  There
    is no time-gap limit.  ``keep`` names extra key columns (such as
    ``log_set``) that partition the pairing as well.  With
    ``self_loops=False`` hops from a station to itself are dropped.  With
    ``tasks`` the input may hold repeats: it is dealt out to so many tasks,
    which drop repeats and pair what is left, so sightings move only once.
    With ``last`` each subscriber's last sighting is a row too, with NULL for
    where it leads, so that there is one row for each sighting.
    """
    if last and not self_loops:
        raise ValueError("without self-loops there is no row for each sighting")
    keys = [*keep, "imsi"]
    bucketed = sightings if BUCKET in sightings.columns else sightings.withColumn(BUCKET, floor_div("start_ms", bucket_ms))
    if tasks is not None:
        bucketed = bucketed.repartition(tasks, *keys, BUCKET).distinct()
    within = in_bucket(keep)
    whole_bucket = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    # One sort per bucket gives each sighting its successor and the bucket's first sighting.
    # Each column is taken on its own: structs would be shuffled beside the columns they are made of,
    # and whole, even where a query needs only a part of a hop.
    paired = bucketed.select(
        "*",
        F.lead(F.lit(True)).over(within).alias("_more"),
        *(F.lead(c).over(within).alias(f"_next_{c}") for c in SIGHTING_COLUMNS[1:]),
        *(F.first(c).over(whole_bucket).alias(f"_first_{c}") for c in SIGHTING_COLUMNS[1:]),
    )
    inner = _as_hops(paired.where("_more"), keep)
    # The last sighting of each bucket (no successor inside it) stands for the bucket:
    # it carries the bucket's first sighting too.
    ends = paired.where("_more IS NULL").select(
        *keys,
        *SIGHTING_COLUMNS[1:],
        F.lead(F.lit(True)).over(across).alias("_more"),
        *(F.lead(f"_first_{c}").over(across).alias(f"_next_{c}") for c in SIGHTING_COLUMNS[1:]),
    )
    boundary = _as_hops(ends if last else ends.where("_more"), keep)
    hops = inner.unionByName(boundary)
    if not self_loops:
        hops = hops.where(F.col("src") != F.col("dst"))
    return hops


def hops_within(hops: DataFrame, max_gap_ms: int) -> DataFrame:
    """Hops whose two sightings lie at most ``max_gap_ms`` apart; the rest are dropped, not paired anew."""
    return hops.where(F.col("dst_ms") - F.col("src_ms") <= F.lit(max_gap_ms))


def hop_distances(hops: DataFrame, axis_zero: bool = True) -> DataFrame:
    """Add ``distance_km``: great-circle km, rounded to 6 decimals (see ``hop_distance_km``)."""
    return hops.withColumn(
        "distance_km",
        hop_distance_km("src", "src_lon", "src_lat", "dst", "dst_lon", "dst_lat", axis_zero=axis_zero),
    )


def edge_traffic(hops: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hops per directed (src, dst, distance_km): counts hops, not people; A->B and B->A differ."""
    return hops.groupBy(*keep, "src", "dst", "distance_km").agg(F.count(F.lit(1)).alias("n_hops"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Add ``weight`` = n_hops / distance_km / 1000 (hops per metre); NULL at distance 0."""
    d = F.col("distance_km")
    return edges.withColumn("weight", F.when(d != F.lit(0.0), F.col("n_hops") / d / F.lit(1000)))


def frequent_edges(edges: DataFrame, min_hops: int = 5) -> DataFrame:
    """Edges travelled at least ``min_hops`` times (each distance variant judged on its own)."""
    return edges.where(F.col("n_hops") >= F.lit(min_hops))


def edge_users(hops: DataFrame) -> DataFrame:
    """Subscribers on each edge, once per hop, sorted as text.

    Builds one array per edge; keep it off the path to the edge counts.
    """
    return hops.groupBy("src", "dst", "distance_km").agg(
        F.sort_array(F.collect_list("imsi")).alias("users")
    )


def user_hour_stations(sightings: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Stations each subscriber was seen at per local day and hour, once per sighting row, sorted."""
    local = local_wallclock("start_ms", tz)
    return (
        sightings.select(
            local.cast("date").alias("day"), F.hour(local).cast("int").alias("hour"), "imsi", "station_id"
        )
        .groupBy("day", "hour", "imsi")
        .agg(F.sort_array(F.collect_list("station_id")).alias("stations"))
    )


def user_trajectories(sightings: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Each subscriber's sightings in (start, station, lon, lat) order, repeats side by side.

    Sorting happens per (subscriber, day) in parallel; the per-subscriber step
    only concatenates the sorted day pieces in day order.
    """
    point = F.struct(
        F.col("start_ms"), F.col("station_id"), F.col("lon"), F.col("lat")
    )
    pieces = (
        sightings.withColumn("_bucket", floor_div("start_ms", bucket_ms))
        .groupBy("imsi", "_bucket")
        .agg(F.sort_array(F.collect_list(point)).alias("_piece"))
    )
    return pieces.groupBy("imsi").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_bucket", "_piece"))),
                lambda x: x["_piece"],
            )
        ).alias("path")
    )


def user_day_trajectories(sightings: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Each subscriber's distinct sightings of one local day in order, so that no row grows with the length of the log."""
    point = F.struct("start_ms", "station_id", "lon", "lat")
    return sightings.groupBy("imsi", local_wallclock("start_ms", tz).cast("date").alias("day")).agg(
        F.sort_array(F.collect_list(point)).alias("path")
    )


def transition_probabilities(hops: DataFrame) -> DataFrame:
    """Share of each station's outgoing hops that go to each next station, whatever the positions."""
    pairs = hops.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_hops"))
    out = Window.partitionBy("src")
    return pairs.withColumn("p", F.col("n_hops") / F.sum("n_hops").over(out))


def heavy_hitter_edges(hops: DataFrame, share: float = 0.001) -> DataFrame:
    """Station pairs carrying at least ``share`` of all hops, with their hop counts.

    Counts are exact: a partial aggregate per pair is as cheap as a sketch
    here, because the number of station pairs is small next to the hops.
    """
    pairs = hops.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_hops_approx"))
    # The few pair counts are kept, so hops are paired once for both their sum and the choice.
    pairs = checkpointed(pairs)
    total = pairs.agg(F.sum("n_hops_approx")).first()[0] or 0
    return pairs.where(F.col("n_hops_approx") >= F.lit(share * total))


def subscriber_day_mobility(hops: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Per subscriber and local day: sightings, distinct stations and kilometres travelled from them.

    Takes hops with ``distance_km`` and each subscriber's last sighting
    (``station_hops`` with ``last``), which stand for all sightings; a hop
    counts on the day it starts.  They are summed per station first, which
    bounds the rows of a busy subscriber and makes the distinct count a plain count.
    """
    day = local_wallclock("src_ms", tz).cast("date").alias("day")
    per_station = hops.groupBy("imsi", day, "src").agg(F.count(F.lit(1)).alias("n"), F.sum("distance_km").alias("km"))
    return per_station.groupBy("imsi", "day").agg(
        F.sum("n").alias("n_sightings"), F.count(F.lit(1)).alias("n_stations"), F.round(F.sum("km"), 6).alias("distance_km")
    )


def homes_and_works(sightings: DataFrame, place: str, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """``imsi, home, work``: where each subscriber is seen on the most days, at night and in working hours.

    Home counts days with sightings between 20:00 and 07:00, work Mondays to
    Fridays between 9:00 and 18:00; equal counts go to the smallest
    ``place``.  Subscribers without either are left out.
    """
    local = local_wallclock("start_ms", tz)
    hour = F.hour(local)
    at_work = hour.between(9, 17) & (F.weekday(local) < 5)
    role = F.when((hour >= 20) | (hour <= 6), "home").when(at_work, "work")
    seen = sightings.select("imsi", F.col(place).alias("place"), local.cast("date").alias("day"), role.alias("role")).where("role IS NOT NULL")
    days = seen.distinct().groupBy("imsi", "place", "role").agg(F.count(F.lit(1)).alias("n_days"))
    best = F.struct(-F.col("n_days"), "place")
    places = days.groupBy("imsi").agg(
        *(F.min(F.when(F.col("role") == name, best))["place"].alias(name) for name in ("home", "work"))
    )
    return places.where("home IS NOT NULL AND work IS NOT NULL")


def commuter_flows(sightings: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Subscribers by the station they live near and the one they work near: ``home, work, n_users``."""
    return homes_and_works(sightings, "station_id", tz).groupBy("home", "work").agg(F.count(F.lit(1)).alias("n_users"))


def private_commuter_flows(
    sessions: DataFrame, epsilon: float = 1.0, box=schemas.CITY_BOX, cells_per_degree: int = 16, tz: str = schemas.DEFAULT_TZ
) -> DataFrame:
    """Commuters between areas of ``box``, with noise that hides whether any one subscriber is in the data.

    ``home_lon, home_lat, work_lon, work_lat, n_users`` for every ordered pair
    of areas, also those that nobody travels, since a missing row would tell as
    much as a number.  A subscriber has one home and one work area, so adding
    or removing one changes a single count by one, and Laplace noise of scale
    ``1 / epsilon`` on each count makes the whole table ``epsilon``-differentially
    private.  Each call draws new noise; publish one result, for averages over
    several would wear the protection off.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    corner = F.struct(*[(F.floor(F.col(c) * cells_per_degree) / cells_per_degree).alias(c) for c in ("lon", "lat")])
    seen = sessions.where(F.col("imsi").isNotNull() & F.col("start_ms").isNotNull() & in_box("lon", "lat", box))
    exact = homes_and_works(seen.select("imsi", "start_ms", corner.alias("area")), "area", tz)
    exact = exact.groupBy("home", "work").agg(F.count(F.lit(1)).alias("_n"))
    lons, lats = (range(math.floor(low * cells_per_degree), math.floor(high * cells_per_degree) + 1) for low, high in (box[:2], box[2:]))
    areas = [(x / cells_per_degree, y / cells_per_degree) for x in lons for y in lats]
    kind = "struct<lon: double, lat: double>"
    pairs = sessions.sparkSession.createDataFrame([(a, b) for a in areas for b in areas], f"home {kind}, work {kind}")
    # The difference of two exponential variables; 1 - rand() is never 0.
    noise = (F.log(1 - F.rand()) - F.log(1 - F.rand())) / epsilon
    return pairs.join(exact, ["home", "work"], "left").select(
        F.col("home.lon").alias("home_lon"), F.col("home.lat").alias("home_lat"),
        F.col("work.lon").alias("work_lon"), F.col("work.lat").alias("work_lat"),
        (F.coalesce("_n", F.lit(0)) + noise).alias("n_users"),
    )
