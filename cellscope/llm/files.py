"""Binary files written by Spark tasks into the shared folder, and their list.

A task writes its file under a name of its own and returns a row that
describes it.  Those rows are saved as a Parquet list, so a task that runs
twice (a lost executor, a speculative copy) leaves an extra file that no list
names, and readers see each row once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cellscope.sources.workspace import job_dir, new_generation


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, by its URI or absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's files, in the shared folder."""
    return new_generation(job_dir(spark, name))


def write_files(
    rows: DataFrame,
    folder: str,
    suffix: str,
    write: Callable[[Iterator[pa.RecordBatch], fs.FileSystem, str], dict | None],
    schema: str,
) -> DataFrame:
    """One file per partition of ``rows``; returns the saved list of files, ``path`` and the columns of ``schema``.

    ``write(batches, file_system, path)`` writes the file and returns its row
    without ``path``, or None for a partition without rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = locate(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}{suffix}"
        row = write(batches, store, f"{base}/{name}")
        if row is not None:
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", **row}])

    listed = f"{folder}/list"
    rows.mapInArrow(run, f"path string, {schema}").write.parquet(listed)
    return rows.sparkSession.read.parquet(listed)


def one_per_task(files: DataFrame) -> DataFrame:
    """The list of files dealt out so that each task reads about one."""
    return files.repartition(max(1, files.count()))
