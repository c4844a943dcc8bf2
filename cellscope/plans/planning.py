"""Queries for planning the network and the city: forecasts, outages, handovers, routes and reach.

``*_SQL`` constants state results in plain SQL over views named after the
tables, comparing all pairs where the Spark plan uses an index or running sums.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.geo import haversine_km
from cellscope.operators import concurrency as cc
from cellscope.operators import graph, routes, sketches
from cellscope.operators import mobility as mob
from cellscope.operators import stations as st
from cellscope.operators.channels import channel_demand
from cellscope.operators.forecast import hourly_load_forecast as forecast_load
from cellscope.operators.handover import neighbour_handover
from cellscope.operators.outages import station_outages as find_outages
from cellscope.plans import concurrency, mobility
from cellscope.plans._inputs import conn_archive, conn_log, station_kpi
from cellscope.sources import workspace

_LOCAL = "((TIMESTAMP '1970-01-01' + to_milliseconds(start_ms)) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai')"

#: Pairs of stations within a kilometre, each compared with every other.
STATION_NEIGHBOUR_HANDOVER_SQL = f"""
WITH spots AS (
  SELECT station_id, lon, lat FROM ({mobility.DISTINCT_SIGHTINGS_SQL}) GROUP BY station_id, lon, lat
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, lon, lat) = 1),
pairs AS (
  SELECT a.station_id AS src, b.station_id AS dst, 2 * 6371.0 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))) AS distance_km
  FROM spots a JOIN spots b ON a.station_id <> b.station_id),
moves AS (SELECT src, dst, count(*) AS n_moves FROM ({mobility.STATION_HOPS_SQL}) WHERE dst_ms - src_ms <= 60000 GROUP BY src, dst)
SELECT src, dst, distance_km, coalesce(n_moves, 0) AS n_moves FROM pairs LEFT JOIN moves USING (src, dst) WHERE distance_km <= 1
"""

#: Each connection ranked against all earlier summaries of its station.
KPI_AT_CONNECTION_SQL = f"""
WITH usable AS (
  SELECT * FROM (SELECT * FROM station_kpi QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY line_no) = 1)
  WHERE success_rate IS NOT NULL AND n_conn <> 0)
SELECT c.start_ms, c.station_id, c.imsi, c.outcome, k.day AS kpi_day, k.success_rate AS kpi_success_rate, k.n_conn AS kpi_n_conn
FROM (SELECT row_number() OVER () AS r, CAST({_LOCAL} AS DATE) AS local_day, * FROM conn_archive) c
LEFT JOIN usable k ON k.station_id = c.station_id AND k.day < c.local_day
QUALIFY row_number() OVER (PARTITION BY c.r ORDER BY k.day DESC NULLS LAST) = 1
"""

#: Each silence joined with all starts of other stations inside it.
STATION_OUTAGES_SQL = f"""
WITH starts AS (
  SELECT DISTINCT station_id, imsi, start_ms, isodow({_LOCAL}) * 24 + hour({_LOCAL}) AS of_week
  FROM conn_archive WHERE station_id IS NOT NULL AND imsi IS NOT NULL),
total AS (SELECT of_week, count(*) AS n FROM starts GROUP BY ALL),
own AS (SELECT station_id, of_week, count(*) AS n FROM starts GROUP BY ALL),
silences AS (
  SELECT station_id, start_ms, lead(start_ms) OVER (PARTITION BY station_id ORDER BY start_ms) AS end_ms
  FROM (SELECT DISTINCT station_id, start_ms FROM starts))
SELECT s.station_id, s.start_ms, s.end_ms, sum(own.n / (total.n - own.n)) AS n_missed
FROM silences s
JOIN starts o ON o.start_ms > s.start_ms AND o.start_ms < coalesce(s.end_ms, 9e18::BIGINT) AND o.station_id <> s.station_id
JOIN own ON own.station_id = s.station_id AND own.of_week = o.of_week
JOIN total ON total.of_week = o.of_week
GROUP BY ALL HAVING sum(own.n / (total.n - own.n)) >= 10
"""

#: Channels tried one by one for each station's busiest hour.
STATION_CHANNEL_DEMAND_SQL = f"""
WITH RECURSIVE busiest AS (
  SELECT station_id, day, hour, sum(n_users) / 360 AS erlangs
  FROM (SELECT station_id, n_users, CAST({_LOCAL} AS DATE) AS day, CAST(hour({_LOCAL}) AS INTEGER) AS hour
        FROM (SELECT *, slot * 10000 AS start_ms FROM ({concurrency.SLOT_CONCURRENCY_SQL})))
  GROUP BY station_id, day, hour
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY sum(n_users) DESC, day, hour) = 1),
tried AS (
  SELECT station_id, erlangs, CAST(0 AS BIGINT) AS n, CAST(1 AS DOUBLE) AS blocking FROM busiest
  UNION ALL
  SELECT station_id, erlangs, n + 1, erlangs * blocking / (n + 1 + erlangs * blocking) FROM tried WHERE blocking > 0.02)
SELECT station_id, day, hour, erlangs, (SELECT max(n) FROM tried t WHERE t.station_id = b.station_id) AS channels FROM busiest b
"""


def _log_day(year: int) -> Column:
    """The day that a log set ``SETmmdd`` names."""
    return F.try_to_date(F.concat(F.lit(str(year)), F.substring("log_set", 4, 4)), "yyyyMMdd")


def hourly_load_forecast(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Expected hourly load of each site-box station in the week after the archive, for capacity planning."""
    archive = conn_archive(spark, data_dir)
    covered = archive.select(_log_day(year).alias("day")).distinct().where("day IS NOT NULL")
    return forecast_load(cc.hourly_load_of_sessions(cc.region_sessions(archive)), covered)


def station_neighbour_handover(spark: SparkSession, data_dir: str, max_km: float = 1.0, max_gap_ms: int = 60_000) -> DataFrame:
    """How often subscribers move between stations within a kilometre in at most a minute, to plan handovers."""
    seen = mobility.distinct_sightings(spark, data_dir, bucket_ms=mob.DEFAULT_BUCKET_MS)
    return neighbour_handover(seen, mobility.hops(spark, data_dir), max_km, max_gap_ms)


def kpi_at_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived connections with the quality of their station as it was known the day before, to learn what foretells failures."""
    connections = conn_archive(spark, data_dir).select("start_ms", "station_id", "imsi", "outcome")
    return st.kpi_at_connection(connections, station_kpi(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str, min_missed: float = 10) -> DataFrame:
    """Times at which a station was silent while traffic elsewhere went on."""
    return find_outages(conn_archive(spark, data_dir), min_missed)


def users_in_any_period(
    spark: SparkSession, data_dir: str, from_hour: datetime = datetime(2012, 8, 13), to_hour: datetime = datetime(2012, 8, 20)
) -> DataFrame:
    """Approximate distinct subscribers per station in a period of whole local hours, from a stored hourly summary.

    Each call writes the summary anew; to ask for more periods, read its folder
    and call ``sketches.users_between``, which doesn't need the log.
    """
    folder = workspace.new_generation(workspace.job_dir(spark, "station_hour_users", source=data_dir))
    sketches.station_hour_sketches(conn_archive(spark, data_dir)).write.parquet(folder)
    return sketches.users_between(spark.read.parquet(folder), from_hour, to_hour)


def frequent_routes(spark: SparkSession, data_dir: str, min_users: int = 5, max_gap_ms: int = 4 * 3_600_000) -> DataFrame:
    """Routes over three or more stations that several subscribers travelled: the city's corridors."""
    return routes.frequent_routes(mobility.region_sightings(spark, data_dir), min_users, max_gap_ms)


def station_travel_distance(spark: SparkSession, data_dir: str, source: str | None = None, min_hops: int = 5) -> DataFrame:
    """How far stations lie from ``source`` along the ways that subscribers travel.

    A way leads from one station to another if ``min_hops`` hops do; it is as
    long as the shortest of them.  The source is the twelfth station of
    the daily summary unless given.
    """
    length = haversine_km("src_lon", "src_lat", "dst_lon", "dst_lat")
    hops = mobility.hops(spark, data_dir).where("src != dst").groupBy("src", "dst")
    edges = hops.agg(F.count(F.lit(1)).alias("n"), F.min(length).alias("length")).where(F.col("n") >= min_hops)
    if source is None:
        start = st.nth_station(st.first_per_station(station_kpi(spark, data_dir)), 12).select(F.col("station_id").alias("v"))
    else:
        start = spark.createDataFrame([(source,)], "v string")
    return graph.shortest_distances(edges, start).select(F.col("v").alias("station_id"), F.col("distance").alias("distance_km"))


def private_commuter_flows(spark: SparkSession, data_dir: str, epsilon: float = 1.0) -> DataFrame:
    """Commuters between areas of the city, noisy enough to be published."""
    return mob.private_commuter_flows(conn_archive(spark, data_dir), epsilon)


def station_cover(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """Stations that together reach as many subscribers as possible, to place notices or surveys."""
    return st.station_cover(conn_log(spark, data_dir), k)


def station_channel_demand(spark: SparkSession, data_dir: str, max_blocking: float = 0.02) -> DataFrame:
    """Channels each station needs so that even its busiest hour blocks few calls, for capacity planning."""
    return channel_demand(cc.hourly_load_of_sessions(conn_log(spark, data_dir)), max_blocking)
