"""Streaming sources: a folder that receives table files as they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellscope import schemas
from cellscope.sources import workspace


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = workspace._fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` in ``data_dir`` as they arrive.

    ``<name>.parquet`` is normally a folder of part files; when it is a
    single file the stream watches ``data_dir`` for that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def conn_log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "conn_log", schemas.CONN_LOG, max_files_per_trigger)


def raw_lines_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "raw_lines", schemas.RAW_LINES, max_files_per_trigger)
