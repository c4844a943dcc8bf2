"""Tab-separated text sinks and their read-back.

Writers take the destination folder from the caller and use Spark's commit
protocol, so a folder appears complete or not at all.  They never overwrite
by default: the jobs in ``cellscope.plans`` write each run into a new
generation folder (see ``workspace.latest_generation``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.sources.tables import read_tsv


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as tab-separated text, no header; NULL is an empty field."""
    (
        df.write.mode(mode)
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def hourly_load_lines(hourly: DataFrame) -> DataFrame:
    """``station<TAB>yyyy-MM-dd<TAB>HH<TAB>user_slots`` lines of an hourly load table."""
    return hourly.select(
        F.concat_ws(
            "\t",
            F.col("station_id"),
            F.date_format(F.col("day"), "yyyy-MM-dd"),
            F.format_string("%02d", F.col("hour")),
            F.col("user_slots").cast("string"),
        ).alias("line")
    )


def write_hourly_load(hourly: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write hourly load as text lines: station, day, two-digit hour, total."""
    hourly_load_lines(hourly).write.mode(mode).text(path)


def read_hourly_load_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text written by ``write_hourly_load`` back into typed columns."""
    return read_tsv(spark, path, schemas.HOURLY)


def write_weighted_edges(edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Five fields: src, dst, distance_km, n_hops, weight; an undefined weight is an empty field."""
    write_tsv(edges.select("src", "dst", "distance_km", "n_hops", "weight"), path, mode)


def read_weighted_edges(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, schemas.WEIGHTED_EDGES)


def write_edge_traffic(edges: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Four fields: src, dst, distance_km, n_hops."""
    write_tsv(edges.select("src", "dst", "distance_km", "n_hops"), path, mode)


def read_edge_traffic(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, schemas.EDGES)


def region_session_fields(sessions: DataFrame) -> DataFrame:
    """Station, subscriber, and start and end as exact epoch seconds with three decimals."""
    def seconds(c):
        return (F.col(c).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(13,3)")

    return sessions.select(
        "station_id", "imsi", seconds("start_ms").alias("start_s"), seconds("end_ms").alias("end_s")
    )


def write_region_sessions(sessions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the region extract: station, subscriber, start and end in epoch seconds."""
    write_tsv(region_session_fields(sessions), path, mode)


def read_region_sessions(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, schemas.REGION_SESSIONS_TEXT)


def write_trip_matrix(matrix: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Six fields: origin, destination, hour, n_trips, n_users, mean_trip_ms."""
    write_tsv(matrix.select(*schemas.TRIP_MATRIX.names), path, mode)


def read_trip_matrix(spark: SparkSession, path: str) -> DataFrame:
    return read_tsv(spark, path, schemas.TRIP_MATRIX)
