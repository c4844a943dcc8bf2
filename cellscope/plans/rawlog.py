"""Queries over raw tab-separated log lines (``raw_lines``: path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.sources import rawlog, text_logs
from cellscope.plans._inputs import raw_lines

_FIELDS = r"string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9))"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _f(i: int) -> str:
    return f"nullif(f[{i + 1}], '')"


def _ms(i: int) -> str:
    return f"CASE WHEN regexp_full_match({_f(i)}, {_DEC}) THEN CAST(trunc(CAST({_f(i)} AS DECIMAL(38,9)) * 1000) AS BIGINT) END"


def _num(i: int) -> str:
    return f"CASE WHEN regexp_full_match({_f(i)}, {_DEC}) THEN CAST({_f(i)} AS DOUBLE) END"


READ_SESSIONS_SQL = f"""
SELECT path, line_no, {_ms(0)} AS start_ms, {_ms(1)} AS end_ms, {_f(2)} AS station_id, {_f(3)} AS imsi,
       {_num(25)} AS lon, {_num(26)} AS lat
FROM (SELECT *, {_FIELDS} AS f FROM raw_lines)
"""

REJECTED_LINES_SQL = f"""
SELECT path, line_no, reason, line FROM (
  SELECT path, line_no, line,
    CASE WHEN regexp_replace(line, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank'
         WHEN len(f) < 27 THEN 'short'
         WHEN NOT regexp_full_match(f[1], {_DEC}) THEN 'bad_start'
         WHEN NOT regexp_full_match(f[2], {_DEC}) THEN 'bad_end'
         WHEN NOT regexp_full_match(f[26], {_DEC}) OR NOT regexp_full_match(f[27], {_DEC}) THEN 'bad_position'
         WHEN f[3] = '' OR f[4] = '' THEN 'missing_id' END AS reason
  FROM (SELECT *, {_FIELDS} AS f FROM raw_lines))
WHERE reason IS NOT NULL
"""


def read_sessions(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Raw lines parsed into six typed session columns; NULL for unusable fields, or an error if ``strict``."""
    return rawlog.parse_sessions(raw_lines(spark, data_dir), strict)


def read_log_folder(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """A folder of tab-separated text log files as typed session rows with their file and line number."""
    return rawlog.parse_sessions(text_logs.read_log_lines(spark, folder), strict)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the jobs cannot use, each with the first reason it fails."""
    return rawlog.rejected_lines(raw_lines(spark, data_dir))
