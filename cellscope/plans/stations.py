"""Station-quality queries: summaries from the log, rankings and load-against-success curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import stations as st
from cellscope.plans import _inputs, concurrency
from cellscope.plans._inputs import conn_log, load_history

_KPI_AGGS = """
  avg(CASE WHEN outcome = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate,
  avg(response_ms) AS avg_response,
  avg(CASE WHEN retransmitted THEN 1.0 ELSE 0.0 END) AS retransmit_rate,
  avg(CASE WHEN outcome = 'no_reason' THEN 1.0 ELSE 0.0 END) AS no_reason_rate,
  avg(CASE WHEN outcome = 'server' THEN 1.0 ELSE 0.0 END) AS server_rate,
  avg(CASE WHEN outcome = 'tcp' THEN 1.0 ELSE 0.0 END) AS tcp_rate,
  CAST(count(*) AS BIGINT) AS n_conn"""
_CONN = "SELECT * FROM conn_log WHERE station_id IS NOT NULL AND outcome IS NOT NULL"
_HOUR8 = "CAST((floor(start_ms / 3600000) + 8) % 24 AS INTEGER)"
_LOCAL_START = "((TIMESTAMP '1970-01-01' + to_milliseconds(start_ms)) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai')"

STATION_KPI_SQL = f"SELECT station_id, {_KPI_AGGS} FROM ({_CONN}) GROUP BY station_id"

STATION_HOUR_KPI_SQL = f"SELECT station_id, {_HOUR8} AS hour, {_KPI_AGGS} FROM ({_CONN}) GROUP BY ALL"

STATION_HOUR_KPI_PER_DAY_SQL = f"""
SELECT station_id, CAST({_LOCAL_START} AS DATE) AS day, CAST(hour({_LOCAL_START}) AS INTEGER) AS hour, {_KPI_AGGS}
FROM ({_CONN}) GROUP BY ALL
"""

FIRST_PER_STATION_SQL = "SELECT station_id, arg_min(n_conn, line_no) AS n_conn FROM station_kpi GROUP BY station_id"

LAST_PER_STATION_HOUR_SQL = """
SELECT * FROM station_hour_kpi
QUALIFY row_number() OVER (PARTITION BY station_id, hour ORDER BY line_no DESC) = 1
"""

RANK_STATIONS_SQL = f"""
SELECT station_id, n_conn, CAST(row_number() OVER (ORDER BY n_conn DESC, station_id) AS INTEGER) AS station_rank
FROM ({FIRST_PER_STATION_SQL})
"""

TOP_STATIONS_SQL = f"SELECT * FROM ({RANK_STATIONS_SQL}) WHERE station_rank <= 9"

BUSIEST_STATION_SQL = f"SELECT station_id, n_conn FROM ({RANK_STATIONS_SQL}) WHERE station_rank = 1"

NTH_STATION_SQL = f"SELECT station_id, n_conn FROM ({RANK_STATIONS_SQL}) WHERE station_rank = 12"

RANKED_STATION_PROFILE_SQL = f"""
SELECT * FROM ({LAST_PER_STATION_HOUR_SQL}) WHERE station_id IN (SELECT station_id FROM ({NTH_STATION_SQL}))
"""

_CURVE = """
SELECT station_id,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY n_conn, success_rate NULLS FIRST, hour) AS INTEGER)
         AS point, hour, n_conn, success_rate
FROM ({rows})
"""

LOAD_SUCCESS_CURVE_SQL = _CURVE.format(rows=LAST_PER_STATION_HOUR_SQL)

LOAD_SUCCESS_REPORT_SQL = _CURVE.format(rows=RANKED_STATION_PROFILE_SQL)

_TOP_FROM_LOG = f"""
SELECT station_id, CAST(count(*) AS BIGINT) AS n_conn,
       CAST(row_number() OVER (ORDER BY count(*) DESC, station_id) AS INTEGER) AS station_rank
FROM ({_CONN}) GROUP BY station_id
"""

TOP_STATIONS_FROM_LOG_SQL = f"SELECT * FROM ({_TOP_FROM_LOG}) WHERE station_rank <= 9"

LOAD_SUCCESS_CURVE_FROM_LOG_SQL = f"""
SELECT station_id,
       CAST(row_number() OVER (ORDER BY n_conn, success_rate, hour) AS INTEGER) AS point,
       hour, n_conn, success_rate
FROM (SELECT station_id, {_HOUR8} AS hour, CAST(count(*) AS BIGINT) AS n_conn,
             avg(CASE WHEN outcome = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate
      FROM ({_CONN})
      WHERE station_id IN (SELECT station_id FROM ({_TOP_FROM_LOG}) WHERE station_rank = 12)
      GROUP BY ALL)
"""

STATION_HOUR_MAP_SQL = f"""
SELECT station_id, map_from_entries(list({{'k': hour, 'v': {{'success_rate': success_rate,
  'avg_response': avg_response, 'retransmit_rate': retransmit_rate, 'no_reason_rate': no_reason_rate,
  'server_rate': server_rate, 'tcp_rate': tcp_rate, 'n_conn': n_conn}}}} ORDER BY hour)) AS by_hour
FROM ({LAST_PER_STATION_HOUR_SQL}) GROUP BY station_id
"""

SUCCESS_LOAD_FIT_SQL = f"""
SELECT station_id, CAST(count(*) AS BIGINT) AS n_points,
       regr_intercept(success_rate, n_conn) AS intercept, regr_slope(success_rate, n_conn) AS slope
FROM ({LAST_PER_STATION_HOUR_SQL}) WHERE success_rate IS NOT NULL
GROUP BY station_id HAVING count(*) >= 3 AND min(n_conn) < max(n_conn)
"""

TOP_STATION_BY_LOAD_SQL = """
SELECT station_id, arg_min(user_slots, (day, hour, line_no)) AS user_slots
FROM load_history GROUP BY station_id ORDER BY user_slots DESC, station_id LIMIT 1
"""

TOP_STATION_BY_PEAK_LOAD_SQL = """
SELECT station_id, max(user_slots) AS user_slots
FROM load_history GROUP BY station_id ORDER BY user_slots DESC, station_id LIMIT 1
"""

STATION_POSITION_VARIANTS_SQL = """
SELECT station_id, lon, lat, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY station_id) AS share,
       count(*) OVER (PARTITION BY station_id) AS n_positions
FROM (SELECT station_id, lon, lat, count(*) AS n_rows FROM conn_log
      WHERE station_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL)
"""

READ_STATION_KPI_SQL = "SELECT * FROM station_kpi"
READ_STATION_HOUR_KPI_SQL = "SELECT * FROM station_hour_kpi"
READ_HOURLY_LOAD_SQL = "SELECT * FROM load_history"

STATION_QUALITY_CHANGE_SQL = f"""
WITH days AS (
  SELECT * FROM station_kpi QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY line_no) = 1),
earlier AS (
  SELECT station_id, CAST(sum(n_conn) AS BIGINT) AS n_before, sum(n_conn * success_rate) / sum(n_conn) AS success_before
  FROM days WHERE success_rate IS NOT NULL AND n_conn > 0 GROUP BY station_id),
latest AS (
  SELECT station_id, count(*) AS n_now, avg(CASE WHEN outcome = 'success' THEN 1.0 ELSE 0.0 END) AS success_now
  FROM ({_CONN}) GROUP BY station_id),
pooled AS (
  SELECT *, (n_before * success_before + n_now * success_now) / (n_before + n_now) AS p
  FROM earlier JOIN latest USING (station_id))
SELECT station_id, n_before, success_before, n_now, success_now,
       CASE WHEN p > 0 AND p < 1
            THEN round((success_now - success_before) / sqrt(p * (1 - p) * (1.0 / n_before + 1.0 / n_now)), 6) END AS z
FROM pooled
"""

SUCCESS_BY_CONCURRENCY_SQL = f"""
SELECT c.station_id, coalesce(l.n_users, 0) AS n_users, count(*) AS n_conn,
       avg(CASE WHEN outcome = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate
FROM ({_CONN}) c
LEFT JOIN ({concurrency.SLOT_CONCURRENCY_SQL}) l ON l.station_id = c.station_id AND l.slot = floor(c.start_ms / 10000)
GROUP BY ALL
"""


def station_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: outcome shares, mean response, retransmission rate and connections from the log."""
    return st.station_kpi(conn_log(spark, data_dir))


def station_hour_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station measures per station and hour of day (UTC+8), pooling days."""
    return st.station_hour_kpi(conn_log(spark, data_dir))


def station_hour_kpi_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station measures per station, local day and hour."""
    return st.station_hour_kpi_per_day(conn_log(spark, data_dir))


def first_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's connection count from its first row of the daily summary."""
    return st.first_per_station(_inputs.station_kpi(spark, data_dir))


def last_per_station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (station, hour) of the hourly summary: its last row in file order."""
    return st.last_per_station_hour(_inputs.station_hour_kpi(spark, data_dir))


def station_hour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, its hourly summary as a map from hour to metrics."""
    return st.station_hour_map(_inputs.station_hour_kpi(spark, data_dir))


def rank_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations ranked by connection count, busiest first."""
    return st.rank_stations(_inputs.station_kpi(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine busiest stations of the daily summary."""
    return st.top_stations(st.first_per_station(_inputs.station_kpi(spark, data_dir)), 9)


def busiest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest station of the daily summary."""
    return st.busiest_station(st.first_per_station(_inputs.station_kpi(spark, data_dir)))


def nth_station(spark: SparkSession, data_dir: str, rank: int = 12) -> DataFrame:
    """The station at a 1-based rank of the daily summary (default 12)."""
    return st.nth_station(st.first_per_station(_inputs.station_kpi(spark, data_dir)), rank)


def ranked_station_profile(spark: SparkSession, data_dir: str, rank: int = 12) -> DataFrame:
    """Last-per-hour summary rows of the station ranked twelfth."""
    return st.ranked_station_profile(_inputs.station_hour_kpi(spark, data_dir), _inputs.station_kpi(spark, data_dir), rank)


def load_success_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's hourly (connections, success rate) points in ascending order of load."""
    return st.load_success_curve(st.last_per_station_hour(_inputs.station_hour_kpi(spark, data_dir)))


def load_success_report(spark: SparkSession, data_dir: str, rank: int = 12) -> DataFrame:
    """Load-against-success points of the station ranked twelfth by connections."""
    return st.load_success_curve(ranked_station_profile(spark, data_dir, rank))


def top_stations_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine busiest stations by connections counted in the log."""
    counts = st.connections(conn_log(spark, data_dir)).groupBy("station_id").agg(F.count(F.lit(1)).alias("n_conn"))
    return st.top_stations(counts, 9)


def load_success_curve_from_log(spark: SparkSession, data_dir: str, rank: int = 12) -> DataFrame:
    """Load-against-success points of the twelfth-busiest station, both summaries computed from the log."""
    conns = st.connections(conn_log(spark, data_dir))
    counts = conns.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_conn"))
    picked = st.nth_station(counts, rank).select("station_id")
    hourly = st.station_hour_kpi(conns.join(F.broadcast(picked), "station_id", "left_semi"))
    return st.load_success_curve(hourly)


def success_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the least-squares line of hourly success rate against connections."""
    return st.success_load_fit(st.last_per_station_hour(_inputs.station_hour_kpi(spark, data_dir)))


def top_station_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station whose first hourly row in the earlier results is largest."""
    return st.top_station_by_load(load_history(spark, data_dir), pick="first")


def top_station_by_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station with the largest single hourly load in the earlier results."""
    return st.top_station_by_load(load_history(spark, data_dir), pick="max")


def station_position_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged position of each station with its frequency."""
    return st.station_position_variants(conn_log(spark, data_dir))


def read_station_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily station summary with its declared schema, unchanged."""
    return _inputs.station_kpi(spark, data_dir)


def read_station_hour_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly station summary with its declared schema, unchanged."""
    return _inputs.station_hour_kpi(spark, data_dir)


def read_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier hourly concurrency results with their declared schema, unchanged."""
    return load_history(spark, data_dir)


def station_quality_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each station's connection success changed against the week before, and how far beyond chance."""
    return st.quality_change(_inputs.station_kpi(spark, data_dir), conn_log(spark, data_dir))


def success_by_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's success rate by the number of subscribers present when a connection starts."""
    return st.success_by_concurrency(conn_log(spark, data_dir), concurrency.slot_concurrency(spark, data_dir))
