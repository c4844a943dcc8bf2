"""Queries that add time columns to every ``conn_log`` row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.operators import enrich as en
from cellscope.operators.quality import distinct_sessions as _distinct_sessions
from cellscope.operators.quality import log_defect_counts as _log_defect_counts
from cellscope.plans._inputs import conn_log

_LOCAL_START = "((TIMESTAMP '1970-01-01' + to_milliseconds(start_ms)) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai')"

WITH_HOUR_OF_DAY_SQL = "SELECT *, CAST(((start_ms // 3600000 + 8) % 24 + 24) % 24 AS INTEGER) AS hour FROM conn_log"
WITH_ELAPSED_MS_SQL = "SELECT *, start_ms - 1340000000000 AS elapsed_ms FROM conn_log"
WITH_LOCAL_TIME_SQL = f"""
SELECT *, CAST({_LOCAL_START} AS DATE) AS day, CAST(hour({_LOCAL_START}) AS INTEGER) AS hour,
       CAST(minute({_LOCAL_START}) AS INTEGER) AS minute FROM conn_log
"""
WITH_TIME_SLOT_SQL = """
SELECT *, CAST(floor(start_ms / 10000) AS BIGINT) AS slot,
       CAST(CAST(floor(start_ms / 10000) AS BIGINT) % 6 AS INTEGER) AS slot_in_minute FROM conn_log
"""
WITH_DAY_INDEX_SQL = "SELECT *, CAST(20 + floor((start_ms - 1345392000000) / 86400000) AS BIGINT) AS day_index FROM conn_log"

LOG_DEFECT_COUNTS_SQL = f"""
SELECT log_set, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conn_log c WHERE c.log_set = t.log_set)) AS BIGINT)
    AS n_repeats,
  CAST(count(*) FILTER (WHERE end_ms IS NULL) AS BIGINT) AS n_null_end,
  CAST(count(*) FILTER (WHERE end_ms < start_ms) AS BIGINT) AS n_reversed,
  CAST(count(*) FILTER (WHERE end_ms = start_ms) AS BIGINT) AS n_zero_length,
  CAST(count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS BIGINT) AS n_missing_position,
  CAST(count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL
       AND NOT (lon BETWEEN 120.02 AND 120.48 AND lat BETWEEN 30.15 AND 30.42)) AS BIGINT) AS n_outside_city,
  CAST(count(*) FILTER (WHERE station_id IS NULL OR imsi IS NULL) AS BIGINT) AS n_missing_id,
  CAST(count(*) FILTER (WHERE CAST({_LOCAL_START} AS DATE)
       < make_date(2012, CAST(substr(log_set, 4, 2) AS INTEGER), CAST(substr(log_set, 6, 2) AS INTEGER))) AS BIGINT)
    AS n_late
FROM conn_log t GROUP BY log_set
"""


def with_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the hour of day of its start at UTC+8."""
    return en.with_hour_of_day(conn_log(spark, data_dir), 8)


def with_elapsed_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its start as milliseconds since 1340000000000."""
    return en.with_elapsed_ms(conn_log(spark, data_dir))


def with_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the Asia/Shanghai day, hour and minute of its start."""
    return en.with_local_time(conn_log(spark, data_dir))


def with_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the 10-second slot of its start and the slot's index in the minute."""
    return en.with_time_slot(conn_log(spark, data_dir))


def with_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with a day number where 2012-08-20 (UTC+8) is day 20."""
    return en.with_day_index(conn_log(spark, data_dir))


def log_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log set, rows and counts of each kind of defect."""
    return _log_defect_counts(conn_log(spark, data_dir))


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with exact repeats and re-deliveries collapsed, lazily (see ``jobs.distinct_sessions``)."""
    return _distinct_sessions(conn_log(spark, data_dir))
