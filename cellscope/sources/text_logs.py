"""Text log files as the network delivers them: one record a line, fields separated by tabs.

Files are read in parallel, large ones in several splits.  A line's number is
its position in its file: lines are numbered within each split and offset by
the line counts of the splits before it, so no task sees a whole large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.sources.workspace import checkpointed


def _relative_path(folder: str):
    """The file's path below ``folder``; Spark gives it as an encoded URI."""
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "^[a-z]+:/+", "/")
    plain = "/" + folder.split("://")[-1].removeprefix("file:").strip("/") + "/"
    return F.when(F.instr(path, plain) > 0, F.substring_index(path, plain, -1)).otherwise(path)


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line_no, line`` of every line in the text files below ``folder``, blank ones included.

    Lines end at a line feed, a carriage return or both.  ``path`` is relative
    to the folder and ``line_no`` counts from 1 in each file.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(folder)
        .select(
            _relative_path(folder).alias("path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    # Rows of a split have rising ids within one task, from the first id of the split.
    splits = checkpointed(lines.groupBy("path", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(starts, ["path", "_split"]).select(
        "path", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line"
    )


def stream_log_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path, line_no, line`` of text files as they arrive below ``folder``.

    A stream can't look at a file twice, so each file is read whole by one
    task, up to 2 GB; rotate larger logs before they are delivered.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(_relative_path(folder).alias("path"), F.regexp_replace("value", "(\\r\\n|\\r|\\n)$", "").alias("text"))
    return files.select("path", F.posexplode(F.split("text", "\\r\\n|\\r|\\n", -1)).alias("_at", "line")).select(
        "path", (F.col("_at") + 1).cast("long").alias("line_no"), "line"
    )
