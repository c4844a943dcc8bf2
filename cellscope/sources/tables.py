"""Readers with declared schemas.

Tables are read with their declared schema, never inferred, so a producer
that changes a column type fails loudly at the scan.  Parquet folders are the
storage format; the tab-separated variants read the text exports the station
summaries and concurrency results are also exported as.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_conn_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed session log: one row per connection record."""
    return _read(spark, path, schemas.CONN_LOG)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines with their file path and 1-based line number."""
    return _read(spark, path, schemas.RAW_LINES)


def read_station_kpi(spark: SparkSession, path: str) -> DataFrame:
    """Daily station summary; ``line_no`` keeps the export order."""
    return _read(spark, path, schemas.STATION_KPI)


def read_station_hour_kpi(spark: SparkSession, path: str) -> DataFrame:
    """Hourly station summary; ``line_no`` keeps the export order."""
    return _read(spark, path, schemas.STATION_HOUR_KPI)


def read_hourly_load(spark: SparkSession, path: str) -> DataFrame:
    """Earlier hourly concurrency results; ``day`` stays a DATE."""
    return _read(spark, path, schemas.LOAD_HISTORY)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated text without header, parsed with a declared schema.

    Empty fields read as NULL.  ``mode=FAILFAST`` makes a malformed file an
    error rather than silently dropped rows.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )



def with_file_order(df: DataFrame, name: str = "file_order") -> DataFrame:
    """Add the rows' order in their files, taken at the scan.

    A struct of (file path, start of the file split, row id): rows of one
    file compare by position, files by path.  The row id grows within a scan
    task, so the order needs no sort and no single-task numbering.  Use it
    right after a file read, before any shuffle.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def read_station_kpi_export(spark: SparkSession, path: str) -> DataFrame:
    """The daily station summary as a tab-separated export, with its file order."""
    return with_file_order(read_tsv(spark, path, schemas.STATION_KPI_TEXT))


def read_station_hour_kpi_export(spark: SparkSession, path: str) -> DataFrame:
    """The hourly station summary as a tab-separated export, with its file order."""
    return with_file_order(read_tsv(spark, path, schemas.STATION_HOUR_KPI_TEXT))


def read_hourly_load_export(spark: SparkSession, path: str) -> DataFrame:
    """Hourly concurrency results as written by the concurrency job (station, day, HH, total), with file order."""
    return with_file_order(read_tsv(spark, path, schemas.HOURLY))
