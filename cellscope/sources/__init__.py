"""Typed readers for the session log and summaries, raw-line parsing and tab-separated sinks."""

from cellscope.sources.rawlog import parse_sessions, rejected_lines, typed_log_rows
from cellscope.sources.tables import (
    read_conn_log,
    read_hourly_load,
    read_raw_lines,
    read_station_hour_kpi,
    read_station_kpi,
)

__all__ = [
    "parse_sessions",
    "read_conn_log",
    "read_hourly_load",
    "read_raw_lines",
    "read_station_hour_kpi",
    "read_station_kpi",
    "rejected_lines",
    "typed_log_rows",
]
