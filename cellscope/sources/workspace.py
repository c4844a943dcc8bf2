"""Where jobs put the folders they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach the output and a job
survives the loss of any one machine.  Only a local-mode session without
that setting (a laptop or a test) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark removes a query's shuffle files when the query ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Up to which size Spark broadcasts a table without being told to, and its limit for the steps of iterative jobs.
AUTO_BROADCAST, STEP_BROADCAST = "spark.sql.autoBroadcastJoinThreshold", "1m"
#: How many rows Spark hands to a Python worker at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current and sc.master.startswith("local"):
        return current.rstrip("/")
    # A folder from setCheckpointDir gets a new name in every application, so
    # a restarted job wouldn't find its state there.
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cellscope-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of a job's outputs; jobs that keep state between runs key it by their ``source`` folder."""
    if source is None:
        return f"{shared_dir(spark)}/cellscope/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cellscope/{name}-{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mark_complete(spark: SparkSession, folder: str, marker: str = "_COMPLETE") -> None:
    """Create an empty marker file that declares a multi-part generation complete."""
    fs, jpath = _fs(spark, f"{folder.rstrip('/')}/{marker}")
    fs.create(jpath, True).close()


def new_generation(base: str) -> str:
    """A fresh, time-ordered sub-folder name for one run's output under ``base``."""
    return f"{base.rstrip('/')}/gen={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def subfolders(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of the sub-folders of ``base`` that start with it, sorted."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))


def latest_generation(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The newest complete generation under ``base``: the last one holding ``_SUCCESS``.

    A run that stopped before its commit leaves a generation without the
    marker, which readers never see, so a rerun replaces the output without
    any reader seeing partial or doubled rows.
    """
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if not name.startswith("gen="):
            continue
        candidate = f"{base.rstrip('/')}/{name}"
        fs2, done = _fs(spark, f"{candidate}/{marker}")
        if fs2.exists(done):
            return candidate
    return None


def checkpointed(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """The rows written to the shared folder and read back: cuts lineage and fixes the rows.

    Spark knows the size of what it reads from files, whereas ``checkpoint()``
    hands on the estimate of the plan before it, which every join multiplies
    until an iterative job can't be planned any more.  The files replace the
    shuffles that led to them, so those go as soon as the files are written.
    Otherwise the shuffles of all steps would stay on the executors' disks
    until the driver collects garbage.  The same goes for broadcast tables on
    the driver, hence only small ones are broadcast here unasked.

    ``batch_rows`` limits the rows that reach a Python function at a time; an
    executor holds each batch twice, so steps that read long texts need few.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark)}/cellscope/steps/{uuid.uuid4().hex}"
    before = {CLEAN_SHUFFLES: spark.conf.get(CLEAN_SHUFFLES, "false"), AUTO_BROADCAST: spark.conf.get(AUTO_BROADCAST)}
    spark.conf.set(CLEAN_SHUFFLES, "true")
    if not before[AUTO_BROADCAST].startswith("-"):  # not switched off
        spark.conf.set(AUTO_BROADCAST, STEP_BROADCAST)
    if batch_rows:
        before[BATCH_ROWS] = spark.conf.get(BATCH_ROWS)
        most = int(before[BATCH_ROWS])  # without a limit if not above 0
        spark.conf.set(BATCH_ROWS, str(min(most, batch_rows) if most > 0 else batch_rows))
    try:
        df.select("*").write.parquet(folder)  # a query takes the settings when it is planned, hence the new one
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(folder)
