"""Table access shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.sources import tables


def conn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_conn_log(spark, tables.table_path(data_dir, "conn_log"))


def conn_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_conn_log(spark, tables.table_path(data_dir, "conn_archive"))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw_lines(spark, tables.table_path(data_dir, "raw_lines"))


def station_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_station_kpi(spark, tables.table_path(data_dir, "station_kpi"))


def station_hour_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_station_hour_kpi(spark, tables.table_path(data_dir, "station_hour_kpi"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_hourly_load(spark, tables.table_path(data_dir, "load_history"))
