"""Trips between stops, and the channels of a busiest hour."""

import datetime
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from cellscope.operators import channels, trips
from cellscope.operators.mobility import DEFAULT_BUCKET_MS, SIGHTING_COLUMNS, distinct_sightings
from cellscope.plans import jobs
from oracle import assert_same, duck

MINUTE = 60_000
NOON = 1_345_435_200_000  # 2012-08-20 12:00 in Shanghai


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matrix_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(jobs.trip_matrix(spark, data_dir), duck(data_dir), jobs.TRIP_MATRIX_SQL)


def test_matrix_matches_sql_with_few_stations(spark, tmp_path):
    """A made-up log of subscribers who stay, pass, come back and share instants with themselves."""
    n = F.col("id")
    passing = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(9)) == 0
    spot = F.pmod(F.xxhash64(F.floor(n / F.when(passing, 5).otherwise(48))), F.lit(4))
    spark.range(6000).select(
        (NOON + F.floor(n / 6) * 4 * MINUTE + F.pmod(F.xxhash64("id"), F.lit(3)) * 4 * MINUTE).alias("start_ms"),
        spot.cast("string").alias("station_id"),
        F.pmod(n, F.lit(6)).cast("string").alias("imsi"),
        (120.1 + spot / 100).alias("lon"),
        F.lit(30.2).alias("lat"),
        *(F.lit(None).cast(t).alias(c) for c, t in {"end_ms": "long", "outcome": "string", "retransmitted": "boolean", "response_ms": "int"}.items()),
        F.lit("SET0820").alias("log_set"),
    ).write.parquet(f"{tmp_path}/conn_log.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW conn_log AS SELECT * FROM read_parquet('{tmp_path}/conn_log.parquet/*.parquet')")
    got = jobs.trip_matrix(spark, str(tmp_path))
    assert got.count() > 10
    assert_same(got, con, jobs.TRIP_MATRIX_SQL)


def test_stations_passed_are_no_stops(spark):
    """Made-up day: home for an hour, past two stations, work for half an hour, then home after five hours."""
    seen = [(0, "home"), (60, "home"), (70, "x"), (75, "y"), (80, "work"), (95, "work"), (110, "work"), (410, "home"), (430, "home")]
    rows = [("u", NOON + m * MINUTE, s, 120.1, 30.2) for m, s in seen]
    found = trips.trips(trips.stops(spark.createDataFrame(rows, ["imsi", *SIGHTING_COLUMNS[1:]])))
    assert [(r.origin, r.destination, r.departure_ms, r.arrival_ms) for r in found.collect()] == [("home", "work", NOON + 60 * MINUTE, NOON + 80 * MINUTE)]
    assert [tuple(r) for r in trips.trip_matrix(found).collect()] == [("home", "work", 13, 1, 1, 20.0 * MINUTE)]


def test_stops_within_and_across_hours(spark):
    """Made-up day at home: from one hour into the third, back for a minute, then for a quarter of an hour; a sighting has two positions."""
    seen = [(50, "home"), (70, "home"), (130, "home"), (190, "home"), (191, "x"), (192, "home"), (193, "home"), (194, "x"), (200, "home"), (215, "home"), (216, "x")]
    rows = [("u", NOON + m * MINUTE, s, 120.1, 30.2) for m, s in [*seen, *seen[:3]]] + [("u", NOON + 190 * MINUTE, "home", 120.2, 30.2)]
    df = spark.createDataFrame(rows, SIGHTING_COLUMNS)
    want = [("u", "home", NOON + begin * MINUTE, NOON + end * MINUTE) for begin, end in ((50, 190), (200, 215))]
    for sightings in (distinct_sightings(df), distinct_sightings(df, bucket_ms=DEFAULT_BUCKET_MS)):
        assert sorted(map(tuple, trips.stops(sightings).collect())) == want


def test_sightings_are_shuffled_once_for_trips(spark):
    """By subscriber and hour; after that only what is left of each hour moves, by subscriber."""
    df = spark.createDataFrame([("u", NOON, "home", 120.1, 30.2)], SIGHTING_COLUMNS)
    found = trips.trips(trips.stops(distinct_sightings(df, bucket_ms=DEFAULT_BUCKET_MS)))
    plan = re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())
    assert set(re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan)) == {"imsi, bucket", "imsi"}


def test_channels_of_known_loads(spark):
    """Loads from a published Erlang B table at 2% blocking, and very small and large ones."""
    known = {0.01: 1, 0.0204: 1, 0.0205: 2, 0.223: 2, 1.65: 5, 5.08: 10, 13.1: 20, 87.9: 100}
    got = {r.a: r.n for r in spark.createDataFrame([(a,) for a in known], "a double").select("a", channels.fewest_channels(F.col("a")).alias("n")).collect()}
    assert got == known
    large = spark.range(1).select(channels.fewest_channels(F.lit(50_000.0)).alias("n")).first().n
    assert 49_000 <= large <= 50_000


def test_earliest_of_equal_hours(spark):
    day = datetime.date(2012, 8, 20)
    rows = [("s", day, 9, 720), ("s", day, 8, 720), ("s", day + datetime.timedelta(days=1), 7, 720), ("s", day, 1, 10)]
    got = channels.channel_demand(spark.createDataFrame(rows, "station_id string, day date, hour int, user_slots long")).collect()
    assert [tuple(r)[:4] for r in got] == [("s", day, 8, 2.0)]
