"""Planning queries against exact answers computed row by row in plain Python."""

import datetime
import heapq
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellscope.operators import forecast, graph, handover, outages, routes, sketches
from cellscope.operators import concurrency as cc
from cellscope.operators import mobility as mob
from cellscope.operators import stations as st
from cellscope.plans import mobility, planning
from cellscope.plans._inputs import conn_archive
from cellscope.sources import tables
from oracle import assert_same, duck

HOUR = 3_600_000
MONDAY = 1_345_392_000_000  # 2012-08-20 00:00 in Shanghai


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", ["station_neighbour_handover", "kpi_at_connection", "station_outages", "station_channel_demand"])
def test_matches_sql(spark, folder, name):
    assert_same(getattr(planning, name)(spark, folder), duck(folder), getattr(planning, f"{name.upper()}_SQL"))


def test_forecast_beats_last_week(spark, data_root):
    """The last archived week is forecast from the three before it."""
    archive = conn_archive(spark, os.path.join(data_root, "sf0.1"))
    hourly = cc.hourly_load_of_sessions(cc.region_sessions(archive)).persist()
    covered = archive.select(planning._log_day(2012).alias("day")).distinct().where("day IS NOT NULL")
    start = datetime.date(2012, 8, 13)
    found = forecast.hourly_load_forecast(hourly, covered, start)
    real = forecast.hourly_panel(hourly, covered)
    before = real.select("station_id", F.date_add("day", 7).alias("day"), "hour", F.col("load").alias("last_week"))
    both = found.join(real, ["station_id", "day", "hour"]).join(before, ["station_id", "day", "hour"])
    n, ours, last_week = both.agg(
        F.count(F.lit(1)), F.avg(F.pow(F.col("expected_user_slots") - F.col("load"), F.lit(2))), F.avg(F.pow(F.col("last_week") - F.col("load"), F.lit(2)))
    ).first()
    assert n == 168 * real.select("station_id").distinct().count()
    assert ours < 0.8 * last_week


def test_forecast_of_a_steady_week(spark):
    """A made-up station with 10 at noon on working days and 4 at weekends; one Wednesday has no log."""
    first = datetime.date(2012, 7, 23)
    days = [first + datetime.timedelta(days=i) for i in range(28) if i != 9]
    rows = [("s", d, 12, 4 if d.weekday() >= 5 else 10) for d in days]
    hourly = spark.createDataFrame(rows, "station_id string, day date, hour int, user_slots long")
    got = forecast.hourly_load_forecast(hourly, hourly.select("day").distinct()).collect()
    assert len(got) == 168
    for r in got:
        assert datetime.date(2012, 8, 20) <= r.day <= datetime.date(2012, 8, 26)
        assert r.expected_user_slots == pytest.approx((4 if r.day.weekday() >= 5 else 10) if r.hour == 12 else 0)
    assert forecast.hourly_load_forecast(hourly.limit(0), hourly.select("day").limit(0)).count() == 0


def test_neighbours_anywhere_on_the_globe(spark):
    points = [("a", 179.9999, 0.0), ("b", -179.9999, 0.0), ("c", 0.0, 89.9999), ("d", 180.0, 89.9999), ("e", 10.0, 60.0), ("f", 10.015, 60.0), ("g", 10.04, 60.0), ("h", 10.0, 60.0)]
    pairs = handover.near_pairs(spark.createDataFrame(points, "station_id string, lon double, lat double"), 1.0).collect()
    assert {(r.src, r.dst) for r in pairs} == {(x, y) for one in ("ab", "cd", "ef", "eh", "fh") for x, y in (one, one[::-1])}
    assert all((r.distance_km == 0) == ({r.src, r.dst} == {"e", "h"}) for r in pairs)


def test_planted_outage(spark, conn_rows):
    """Two stations with a start every ten minutes by day for four weeks; one falls silent for a day, and one log day is lost."""
    rows = []
    for day in range(28):
        for step in range(6 * 8, 6 * 22):
            at = MONDAY + day * 24 * HOUR + step * HOUR // 6
            for i, station in enumerate(("a", "b")):
                if day != 9 and not (station == "a" and day == 16):
                    rows.append({"start_ms": at + i, "station_id": station, "imsi": f"u{step % 7}", "log_set": "x"})
    got = outages.station_outages(conn_rows(rows)).collect()
    assert len(got) == 1 and got[0].station_id == "a"
    assert got[0].end_ms - got[0].start_ms == 34 * HOUR + HOUR // 6
    assert 55 < got[0].n_missed < 90
    assert outages.station_outages(conn_rows([])).count() == 0


def test_users_of_any_period(spark, folder):
    rows = [(r.station_id, r.imsi, r.start_ms) for r in conn_archive(spark, folder).collect() if r.station_id is not None and r.imsi is not None]
    summary = sketches.station_hour_sketches(conn_archive(spark, folder)).persist()
    zero = datetime.datetime(1970, 1, 1, 8)
    for low, high in [(datetime.datetime(2012, 8, 13), datetime.datetime(2012, 8, 20)), (datetime.datetime(2012, 7, 30, 17), datetime.datetime(2012, 7, 31, 3))]:
        exact = defaultdict(set)
        for station, imsi, ms in rows:
            if low <= zero + datetime.timedelta(milliseconds=ms) < high:
                exact[station].add(imsi)
        got = {r.station_id: r.n_users_approx for r in sketches.users_between(summary, low, high).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[s] - len(u)) <= max(2, 0.05 * len(u)) for s, u in exact.items())
    assert planning.users_in_any_period(spark, folder).count() > 0
    with pytest.raises(ValueError):
        sketches.users_between(summary, low.replace(minute=5), high)


def test_large_groups_stay_within_five_percent(spark):
    log = spark.range(300_000).selectExpr("CAST(id % 3 AS STRING) AS station_id", "CAST(id % 200000 AS STRING) AS imsi", f"{MONDAY} + id AS start_ms")
    summary = sketches.station_hour_sketches(log.unionByName(log.withColumn("start_ms", F.col("start_ms") + 5 * HOUR)))
    assert summary.agg(F.max(F.octet_length("users"))).first()[0] < 20_000
    got = sketches.users_between(summary, datetime.datetime(2012, 8, 20), datetime.datetime(2012, 8, 21)).collect()
    exact = {r.station_id: r.n for r in log.groupBy("station_id").agg(F.count_distinct("imsi").alias("n")).collect()}
    assert all(abs(r.n_users_approx - exact[r.station_id]) <= 0.05 * exact[r.station_id] for r in got) and len(got) == 3


def plain_routes(sightings, min_users, max_gap_ms):
    pieces = []
    by_user = defaultdict(list)
    for imsi, *point in set(sightings):
        by_user[imsi].append(tuple(point))
    for imsi, points in by_user.items():
        last = None
        for ms, station, *_ in sorted(points):
            if last is None or ms - last > max_gap_ms:
                pieces.append((imsi, []))
            if not pieces[-1][1] or pieces[-1][1][-1] != station:
                pieces[-1][1].append(station)
            last = ms
    found, length = {}, 3
    while True:
        users = defaultdict(set)
        for imsi, piece in pieces:
            for i in range(len(piece) - length + 1):
                users[tuple(piece[i : i + length])].add(imsi)
        frequent = {r: len(u) for r, u in users.items() if len(u) >= min_users}
        if not frequent:
            return found
        found |= frequent
        length += 1


@pytest.mark.parametrize("min_users,gap", [(5, 4 * HOUR), (2, HOUR)])
def test_routes(spark, folder, min_users, gap):
    sightings = [tuple(r) for r in mobility.distinct_sightings(spark, folder).collect()]
    got = planning.frequent_routes(spark, folder, min_users, gap).collect()
    assert {tuple(r.route): r.n_users for r in got} == plain_routes(sightings, min_users, gap)


def test_routes_across_silences(spark):
    """Made-up trips: five subscribers go a-b-c-a; for one of them a long silence cuts the way."""
    rows = []
    for u in range(5):
        pause = 5 * HOUR if u == 4 else 0
        for i, s in enumerate("aabbca"):
            rows.append((f"u{u}", i * 1000 + (pause if i > 4 else 0), s, 1.0, 2.0))
    df = spark.createDataFrame(rows, "imsi string, start_ms long, station_id string, lon double, lat double")
    got = {"".join(r.route): r.n_users for r in routes.frequent_routes(df, 4).collect()}
    assert got == {"abc": 5, "bca": 4, "abca": 4}


def test_travel_distance_matches_dijkstra(spark, folder):
    lengths, counts = {}, Counter()
    for r in mobility.hops(spark, folder).where("src != dst").collect():
        p, q = math.radians(r.src_lat), math.radians(r.dst_lat)
        half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(r.src_lon - r.dst_lon) / 2) ** 2
        lengths[r.src, r.dst] = min(lengths.get((r.src, r.dst), math.inf), 2 * 6371 * math.asin(math.sqrt(half)))
        counts[r.src, r.dst] += 1
    near = defaultdict(list)
    for (a, b), n in counts.items():
        if n >= 2:
            near[a].append((lengths[a, b], b))
    source = max(near, key=lambda v: len(near[v]))
    best, queue = {}, [(0.0, source)]
    while queue:
        d, v = heapq.heappop(queue)
        if v not in best:
            best[v] = d
            for length, w in near[v]:
                heapq.heappush(queue, (d + length, w))
    got = {r.station_id: r.distance_km for r in planning.station_travel_distance(spark, folder, source, min_hops=2).collect()}
    assert got.keys() == best.keys() and len(best) > 3
    assert all(got[v] == pytest.approx(best[v], abs=1e-9) for v in best)


def test_default_source_of_travel_distance(spark, folder):
    twelfth = st.nth_station(st.first_per_station(tables.read_station_kpi(spark, f"{folder}/station_kpi.parquet")), 12).first()
    got = {r.station_id: r.distance_km for r in planning.station_travel_distance(spark, folder).collect()}
    assert got[twelfth.station_id] == 0


def test_distance_along_a_long_path(spark):
    edges = spark.range(12).selectExpr("id AS src", "id + 1 AS dst", "0.5 AS length").union(spark.createDataFrame([(0, 12, 100.0)], "src long, dst long, length double"))
    got = {r.v: r.distance for r in graph.shortest_distances(edges, spark.range(1).toDF("v")).collect()}
    assert got == {i: i / 2 for i in range(13)}


def test_noise_hides_single_subscribers(spark, folder):
    got = planning.private_commuter_flows(spark, folder, epsilon=2.0).collect()
    sightings = mob.region_sightings(conn_archive(spark, folder).fillna("x", ["station_id"]))
    corner = F.struct((F.floor(F.col("lon") * 16) / 16).alias("lon"), (F.floor(F.col("lat") * 16) / 16).alias("lat"))
    exact = Counter((tuple(r.home), tuple(r.work)) for r in mob.homes_and_works(sightings.withColumn("area", corner), "area").collect())
    assert len(got) == 1600 and sum(exact.values()) > 0
    noise = [r.n_users - exact.pop(((r.home_lon, r.home_lat), (r.work_lon, r.work_lat)), 0) for r in got]
    assert not exact
    assert max(map(abs, noise)) <= 12.5
    # Laplace noise of scale 1/2: mean distance 1/2, and as often above as below.
    assert sum(map(abs, noise)) / 1600 == pytest.approx(0.5, abs=0.08)
    assert abs(sum(x > 0 for x in noise) - 800) < 130
    again = planning.private_commuter_flows(spark, folder, epsilon=2.0)
    assert sorted(r.n_users for r in got) != sorted(r.n_users for r in again.collect())


def test_cover(spark, folder):
    users = defaultdict(set)
    for r in tables.read_conn_log(spark, f"{folder}/conn_log.parquet").collect():
        if r.station_id is not None and r.imsi is not None:
            users[r.station_id].add(r.imsi)
    want, reached = [], set()
    for position in range(1, 10):
        station = min(users, key=lambda s: (-len(users[s] - reached), s))
        new = users[station] - reached
        if not new:
            break
        reached |= new
        want.append((position, station, len(new), len(reached)))
    assert [tuple(r) for r in planning.station_cover(spark, folder).orderBy("position").collect()] == want


def test_cover_ends_when_all_are_reached(spark, conn_rows):
    rows = [{"station_id": s, "imsi": u} for s, u in [("b", "1"), ("b", "2"), ("a", "1"), ("a", "2"), ("c", "3"), (None, "4"), ("d", None)]]
    assert [tuple(r) for r in st.station_cover(conn_rows(rows)).collect()] == [(1, "a", 2, 2), (2, "c", 1, 3)]
