"""Hand-derived movement cases: repeats, self-loops, leaving the box, due-north moves, ties, unsorted input."""

from datetime import date

import pytest

from cellscope.operators import mobility as mob
from cellscope.plans import mobility

A = (120.1, 30.2)
B = (120.2, 30.3)
C = (120.2, 30.4)
X = (121.0, 31.0)  # outside the city box


def _s(user, station, t, place):
    return {"imsi": user, "station_id": station, "start_ms": t, "lon": place[0], "lat": place[1], "log_set": "SET0820"}


SIGHTINGS = [
    _s("u1", "A", 1, A), _s("u1", "A", 1, A), _s("u1", "A", 2, A), _s("u1", "B", 3, B), _s("u1", "X", 4, X),
    _s("u1", "C", 5, C),
    _s("u2", "B", 4, B), _s("u2", "A", 1, A), _s("u2", "A", 3, A), _s("u2", "B", 2, B),
    _s("u3", "A", 1, A),
    _s("u4", "B", 1, B), _s("u4", "A", 1, A),
    {**_s("u5", "A", 1, A), "lon": None},  # no position: dropped
]


def _edges(conn_rows, bucket_ms=3_600_000, **kw):
    sightings = mob.distinct_sightings(mob.region_sightings(conn_rows(SIGHTINGS)))
    hops = mob.hop_distances(mob.station_hops(sightings, bucket_ms=bucket_ms, self_loops=kw.get("self_loops", True)),
                             axis_zero=kw.get("axis_zero", True))
    return {(r.src, r.dst, r.distance_km): (r.n_hops, r.weight)
            for r in mob.edge_weights(mob.edge_traffic(hops)).collect()}


@pytest.mark.parametrize("bucket_ms", [1, 2, 3_600_000])
def test_weighted_edges_golden(conn_rows, bucket_ms):
    got = _edges(conn_rows, bucket_ms)
    assert set(got) == {("A", "A", 0.0), ("A", "B", 14.693775), ("B", "A", 14.693775), ("B", "C", 0.0)}
    assert got[("A", "A", 0.0)] == (1, None)
    assert got[("B", "C", 0.0)] == (1, None)
    n, w = got[("A", "B", 14.693775)]
    assert n == 4 and abs(w - 2.722241e-4) < 1e-9
    n, w = got[("B", "A", 14.693775)]
    assert n == 1 and abs(w - 6.805603e-5) < 1e-10


def test_corrected_distances(conn_rows):
    got = _edges(conn_rows, self_loops=False, axis_zero=False)
    assert ("A", "A", 0.0) not in got
    assert ("B", "C", 11.119493) in got


def test_hop_total_law(conn_rows):
    sightings = mob.distinct_sightings(mob.region_sightings(conn_rows(SIGHTINGS)))
    hops = mob.station_hops(sightings, bucket_ms=2)
    users = sightings.select("imsi").distinct().count()
    assert hops.count() == sightings.count() - users


def test_distance_is_symmetric(spark):
    from pyspark.sql import functions as F

    from cellscope.functions.geo import hop_distance_km

    df = spark.createDataFrame([("a", 120.1, 30.2, "b", 120.31, 30.33)], "s string, x1 double, y1 double, d string, x2 double, y2 double")
    fwd = df.select(hop_distance_km("s", "x1", "y1", "d", "x2", "y2")).first()[0]
    back = df.select(hop_distance_km("d", "x2", "y2", "s", "x1", "y1")).first()[0]
    assert fwd == back > 0
    same = df.select(hop_distance_km(F.col("s"), "x1", "y1", F.col("s"), "x1", "y1")).first()[0]
    assert same == 0.0


def test_trajectories_keep_repeats_in_order(conn_rows):
    got = {r.imsi: [(p.start_ms, p.station_id) for p in r.path]
           for r in mob.user_trajectories(mob.region_sightings(conn_rows(SIGHTINGS)), bucket_ms=2).collect()}
    assert got["u1"] == [(1, "A"), (1, "A"), (2, "A"), (3, "B"), (5, "C")]
    assert got["u2"] == [(1, "A"), (2, "B"), (3, "A"), (4, "B")]
    assert got["u4"] == [(1, "A"), (1, "B")]
    assert "u5" not in got


def test_edges_ignore_repeats_and_row_order(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from cellscope.sources.tables import read_conn_log

    log = read_conn_log(spark, os.path.join(data_root, "odd", "conn_log.parquet"))
    doubled = log.unionByName(log.orderBy(F.xxhash64(*log.columns)))

    def edges(df):
        hops = mob.station_hops(mob.distinct_sightings(mob.region_sightings(df)))
        return sorted(map(tuple, mob.edge_weights(mob.edge_traffic(mob.hop_distances(hops))).collect()), key=repr)

    assert edges(doubled) == edges(log)


def test_days_of_subscribers(spark):
    """Made-up: one subscriber moves on two days, with a repeated row; another is seen once."""
    hour = 3_600_000
    rows = [("u1", 0, "A", *A), ("u1", hour, "B", *B), ("u1", hour, "B", *B), ("u1", hour + 1, "B", *B), ("u1", 24 * hour, "A", *A), ("u2", 0, "A", *A)]
    sightings = mob.distinct_sightings(spark.createDataFrame(rows, mob.SIGHTING_COLUMNS), bucket_ms=hour)
    days = mob.subscriber_day_mobility(mob.hop_distances(mob.station_hops(sightings, last=True)))
    first, second = date(1970, 1, 1), date(1970, 1, 2)
    assert sorted(map(tuple, days.collect())) == [("u1", first, 3, 2, 29.38755), ("u1", second, 1, 1, 0.0), ("u2", first, 1, 1, 0.0)]


def test_days_come_from_hops_alone(spark, data_root):
    """The log is read for the hops inside the hours and for those across them, and not for sightings again."""
    found = mobility.subscriber_day_mobility(spark, f"{data_root}/sf0.001")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
