"""Mobility queries over ``conn_log``: sightings, hops and the station movement graph.

Each ``*_SQL`` constant states the result in plain SQL over a view named
``conn_log``; it pairs sightings with one window per subscriber, where the
Spark plan pairs inside time buckets and stitches the bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope import schemas
from cellscope.operators import mobility as mob
from cellscope.plans._inputs import conn_archive, conn_log

_IN_CITY = """imsi IS NOT NULL AND station_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    AND lat BETWEEN 30.15 AND 30.42 AND lon BETWEEN 120.02 AND 120.48"""

REGION_SIGHTINGS_SQL = f"SELECT imsi, start_ms, station_id, lon, lat FROM conn_log WHERE {_IN_CITY}"

DISTINCT_SIGHTINGS_SQL = f"SELECT DISTINCT * FROM ({REGION_SIGHTINGS_SQL})"

_HOPS_TEMPLATE = """
SELECT {keep} imsi, src_ms, src, src_lon, src_lat, dst_ms, dst, dst_lon, dst_lat FROM (
  SELECT {keep} imsi, start_ms AS src_ms, station_id AS src, lon AS src_lon, lat AS src_lat,
         lead(start_ms) OVER w AS dst_ms, lead(station_id) OVER w AS dst,
         lead(lon) OVER w AS dst_lon, lead(lat) OVER w AS dst_lat
  FROM (SELECT DISTINCT {keep} imsi, start_ms, station_id, lon, lat FROM conn_log WHERE """ + _IN_CITY + """)
  WINDOW w AS (PARTITION BY {keep} imsi ORDER BY start_ms, station_id, lon, lat))
WHERE dst IS NOT NULL
"""

STATION_HOPS_SQL = _HOPS_TEMPLATE.format(keep="")

COMMUTER_FLOWS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT imsi, station_id, CAST(t AS DATE) AS day,
         CASE WHEN hour(t) >= 20 OR hour(t) <= 6 THEN 'home'
              WHEN hour(t) BETWEEN 9 AND 17 AND isodow(t) <= 5 THEN 'work' END AS role
  FROM (SELECT *, (TIMESTAMP '1970-01-01' + to_milliseconds(start_ms)) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai' AS t
        FROM conn_archive WHERE start_ms IS NOT NULL AND {_IN_CITY})),
places AS (
  SELECT imsi, role, station_id FROM seen WHERE role IS NOT NULL GROUP BY imsi, role, station_id
  QUALIFY row_number() OVER (PARTITION BY imsi, role ORDER BY count(*) DESC, station_id) = 1)
SELECT h.station_id AS home, w.station_id AS work, count(*) AS n_users
FROM places h JOIN places w ON h.imsi = w.imsi AND h.role = 'home' AND w.role = 'work'
GROUP BY ALL
"""


def _distance_sql(axis_zero: bool) -> str:
    moved = (
        "src_lon <> dst_lon AND src_lat <> dst_lat AND src <> dst"
        if axis_zero
        else "src <> dst AND NOT (src_lon = dst_lon AND src_lat = dst_lat)"
    )
    return f"""round(CASE WHEN {moved} THEN 6371.0 * acos(greatest(-1.0, least(1.0,
        cos(radians(src_lat)) * cos(radians(dst_lat)) * cos(radians(src_lon - dst_lon))
        + sin(radians(src_lat)) * sin(radians(dst_lat))))) ELSE 0.0 END, 6)"""


HOP_DISTANCES_SQL = f"SELECT *, {_distance_sql(True)} AS distance_km FROM ({STATION_HOPS_SQL})"

EDGE_TRAFFIC_SQL = f"""
SELECT src, dst, distance_km, CAST(count(*) AS BIGINT) AS n_hops FROM ({HOP_DISTANCES_SQL}) GROUP BY ALL
"""

_WEIGHT = "CASE WHEN distance_km <> 0 THEN n_hops / distance_km / 1000 END AS weight"

EDGE_WEIGHTS_SQL = f"SELECT *, {_WEIGHT} FROM ({EDGE_TRAFFIC_SQL})"

EDGE_WEIGHTS_CORRECTED_SQL = f"""
SELECT *, {_WEIGHT} FROM (
  SELECT src, dst, {_distance_sql(False)} AS distance_km, CAST(count(*) AS BIGINT) AS n_hops
  FROM ({STATION_HOPS_SQL}) WHERE src <> dst GROUP BY ALL)
"""

EDGE_WEIGHTS_PER_LOG_SET_SQL = f"""
SELECT *, {_WEIGHT} FROM (
  SELECT log_set, src, dst, {_distance_sql(True)} AS distance_km, CAST(count(*) AS BIGINT) AS n_hops
  FROM ({_HOPS_TEMPLATE.format(keep="log_set,")}) GROUP BY ALL)
"""

EDGE_WEIGHTS_TIME_GAP_SQL = f"""
SELECT *, {_WEIGHT} FROM (
  SELECT src, dst, distance_km, CAST(count(*) AS BIGINT) AS n_hops
  FROM ({HOP_DISTANCES_SQL}) WHERE dst_ms - src_ms <= 14400000 GROUP BY ALL)
"""

FREQUENT_EDGES_SQL = f"SELECT * FROM ({EDGE_TRAFFIC_SQL}) WHERE n_hops >= 5"

FREQUENT_WEIGHTED_EDGES_SQL = f"SELECT * FROM ({EDGE_WEIGHTS_SQL}) WHERE n_hops >= 5"

EDGE_USERS_SQL = f"""
SELECT src, dst, distance_km, list(imsi ORDER BY imsi) AS users FROM ({HOP_DISTANCES_SQL}) GROUP BY ALL
"""

_LOCAL_START = "((TIMESTAMP '1970-01-01' + to_milliseconds(start_ms)) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai')"

USER_HOUR_STATIONS_SQL = f"""
SELECT CAST({_LOCAL_START} AS DATE) AS day, CAST(hour({_LOCAL_START}) AS INTEGER) AS hour, imsi,
       list(station_id ORDER BY station_id) AS stations
FROM ({REGION_SIGHTINGS_SQL}) GROUP BY ALL
"""

SUBSCRIBER_DAY_MOBILITY_SQL = f"""
SELECT seen.imsi, seen.day, n_sightings, n_stations, round(coalesce(km, 0), 6) AS distance_km
FROM (SELECT imsi, CAST({_LOCAL_START} AS DATE) AS day, count(*) AS n_sightings, count(DISTINCT station_id) AS n_stations
      FROM ({DISTINCT_SIGHTINGS_SQL}) GROUP BY ALL) seen
LEFT JOIN (SELECT imsi, CAST({_LOCAL_START.replace("start_ms", "src_ms")} AS DATE) AS day, sum(distance_km) AS km
           FROM ({HOP_DISTANCES_SQL}) GROUP BY ALL) moved
ON seen.imsi = moved.imsi AND seen.day = moved.day
"""

USER_TRAJECTORIES_SQL = f"""
SELECT imsi, list({{'start_ms': start_ms, 'station_id': station_id, 'lon': lon, 'lat': lat}}
                  ORDER BY start_ms, station_id, lon, lat) AS path
FROM ({REGION_SIGHTINGS_SQL}) GROUP BY imsi
"""

USER_DAY_TRAJECTORIES_SQL = f"""
SELECT imsi, CAST({_LOCAL_START} AS DATE) AS day,
       list({{'start_ms': start_ms, 'station_id': station_id, 'lon': lon, 'lat': lat}} ORDER BY start_ms, station_id, lon, lat) AS path
FROM ({DISTINCT_SIGHTINGS_SQL}) GROUP BY ALL
"""

TRANSITION_PROBABILITIES_SQL = f"""
SELECT src, dst, n_hops, n_hops / sum(n_hops) OVER (PARTITION BY src) AS p FROM (
  SELECT src, dst, CAST(count(*) AS BIGINT) AS n_hops FROM ({STATION_HOPS_SQL}) GROUP BY ALL)
"""

HEAVY_HITTER_EDGES_SQL = f"""
SELECT src, dst, n_hops_approx FROM (
  SELECT src, dst, CAST(count(*) AS BIGINT) AS n_hops_approx, sum(count(*)) OVER () AS total
  FROM ({STATION_HOPS_SQL}) GROUP BY ALL)
WHERE n_hops_approx >= 0.001 * total
"""


def sightings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return mob.region_sightings(conn_log(spark, data_dir), schemas.CITY_BOX, keep)


def hops(
    spark: SparkSession, data_dir: str, self_loops: bool = True, keep: tuple[str, ...] = (), last: bool = False
) -> DataFrame:
    distinct = distinct_sightings(spark, data_dir, keep, mob.DEFAULT_BUCKET_MS)
    return mob.station_hops(distinct, self_loops=self_loops, keep=keep, last=last)


def region_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-box sightings: subscriber, start, station and position; repeats kept."""
    return sightings(spark, data_dir)


def distinct_sightings(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), bucket_ms: int | None = None
) -> DataFrame:
    """City-box sightings with exact repeats removed."""
    return mob.distinct_sightings(sightings(spark, data_dir, keep), keep, bucket_ms)


def station_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's consecutive city-box sightings paired as hops."""
    return hops(spark, data_dir)


def hop_distances(spark: SparkSession, data_dir: str, last: bool = False) -> DataFrame:
    """City-box hops with the great-circle distance between their stations."""
    return mob.hop_distances(hops(spark, data_dir, last=last))


def edge_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops per directed (src, dst, distance): the unweighted movement graph."""
    return mob.edge_traffic(mob.hop_distances(hops(spark, data_dir)))


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted movement graph: hops per metre for each edge."""
    return mob.edge_weights(edge_traffic(spark, data_dir))


def edge_weights_time_gap(spark: SparkSession, data_dir: str, max_gap_ms: int = 4 * 3_600_000) -> DataFrame:
    """The weighted graph without hops over a longer silence, such as a night, which says little of movement."""
    near = mob.hops_within(hops(spark, data_dir), max_gap_ms)
    return mob.edge_weights(mob.edge_traffic(mob.hop_distances(near)))


def subscriber_day_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each subscriber moved in the city each local day, and at how many stations."""
    return mob.subscriber_day_mobility(hop_distances(spark, data_dir, last=True))


def edge_weights_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted graph without self-loops, distance 0 only for the same station or point."""
    corrected = mob.hop_distances(hops(spark, data_dir, self_loops=False), axis_zero=False)
    return mob.edge_weights(mob.edge_traffic(corrected))


def edge_weights_per_log_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted graph of each log set on its own; hops never link two sets."""
    keep = ("log_set",)
    return mob.edge_weights(mob.edge_traffic(mob.hop_distances(hops(spark, data_dir, keep=keep)), keep))


def frequent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges travelled at least five times."""
    return mob.frequent_edges(edge_traffic(spark, data_dir), 5)


def frequent_weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted edges travelled at least five times."""
    return mob.frequent_edges(edge_weights(spark, data_dir), 5)


def edge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers on each edge, once per hop."""
    return mob.edge_users(mob.hop_distances(hops(spark, data_dir)))


def user_hour_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations each subscriber was seen at per local day and hour."""
    return mob.user_hour_stations(sightings(spark, data_dir))


def user_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's city-box sightings in time order."""
    return mob.user_trajectories(sightings(spark, data_dir))


def user_day_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's way through the city on each local day."""
    return mob.user_day_trajectories(distinct_sightings(spark, data_dir))


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each station's outgoing hops going to each next station."""
    return mob.transition_probabilities(hops(spark, data_dir))


def heavy_hitter_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station pairs carrying at least 0.1% of all hops."""
    return mob.heavy_hitter_edges(hops(spark, data_dir), 0.001)


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers live near one station and work near another, from the archived weeks."""
    return mob.commuter_flows(mob.region_sightings(conn_archive(spark, data_dir)))
