"""Declared schemas and constants shared by readers and operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Local time of the operator's network: UTC+8, no daylight saving in the data years.
DEFAULT_TZ = "Asia/Shanghai"
DEFAULT_UTC_OFFSET_HOURS = 8

# Bounding boxes as (lon_min, lon_max, lat_min, lat_max), edges included.
# SITE_BOX is the small area studied by the concurrency job, CITY_BOX the
# area of the movement graph.
SITE_BOX = (120.0882, 120.0985, 30.3012, 30.3202)
CITY_BOX = (120.02, 120.48, 30.15, 30.42)

SLOT_MS = 10_000
EARTH_RADIUS_KM = 6371.0

OUTCOMES = ("success", "no_reason", "server", "tcp")

CONN_LOG = T.StructType(
    [
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("imsi", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("retransmitted", T.BooleanType()),
        T.StructField("response_ms", T.IntegerType()),
        T.StructField("log_set", T.StringType()),
    ]
)
CONN_LOG_COLUMNS = [f.name for f in CONN_LOG.fields]

RAW_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

METRICS = (
    "success_rate",
    "avg_response",
    "retransmit_rate",
    "no_reason_rate",
    "server_rate",
    "tcp_rate",
)

_METRIC_FIELDS = [T.StructField(m, T.DoubleType()) for m in METRICS]

STATION_KPI = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("day", T.DateType())]
    + _METRIC_FIELDS
    + [T.StructField("n_conn", T.LongType()), T.StructField("line_no", T.LongType())]
)

STATION_HOUR_KPI = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
    + _METRIC_FIELDS
    + [T.StructField("n_conn", T.LongType()), T.StructField("line_no", T.LongType())]
)

LOAD_HISTORY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("user_slots", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("user_slots", T.LongType()),
    ]
)

EDGES = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("n_hops", T.LongType()),
    ]
)

# The same summaries as tab-separated text exports: no day and no line number,
# metrics in the export's field order.
STATION_KPI_TEXT = T.StructType(
    [T.StructField("station_id", T.StringType())]
    + _METRIC_FIELDS
    + [T.StructField("n_conn", T.LongType())]
)
STATION_HOUR_KPI_TEXT = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("hour", T.IntegerType())]
    + _METRIC_FIELDS
    + [T.StructField("n_conn", T.LongType())]
)

WEIGHTED_EDGES = T.StructType(EDGES.fields + [T.StructField("weight", T.DoubleType())])

REGION_SESSIONS_TEXT = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("imsi", T.StringType()),
        T.StructField("start_s", T.DecimalType(13, 3)),
        T.StructField("end_s", T.DecimalType(13, 3)),
    ]
)

TRIP_MATRIX = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("n_trips", T.LongType()),
        T.StructField("n_users", T.LongType()),
        T.StructField("mean_trip_ms", T.DoubleType()),
    ]
)
