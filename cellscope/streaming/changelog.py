"""Per-batch change logs: idempotent writes from ``foreachBatch`` and their read-back.

Batch ``n`` writes into ``<base>/batch=<n>/gen=<time>-<id>``; a replay of
batch ``n`` writes a newer generation.  Readers take, for every batch, its
newest complete generation (one holding the ``_COMPLETE`` marker), so a
replayed batch counts once.

Every ``COMPACT_EVERY`` batches the folded state up to that batch is written
as a snapshot (``<base>/snapshot=<n>/gen=...``), and readers start from the
newest snapshot, so neither listing nor reading grows with the age of the
stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.sources import workspace

MARKER = "_COMPLETE"
COMPACT_EVERY = 50


def batch_generation(base: str, batch_id: int) -> str:
    return workspace.new_generation(f"{base}/batch={batch_id:012d}")


def write_batch(spark: SparkSession, base: str, batch_id: int, parts: dict[str, DataFrame]) -> None:
    """Write the named parts of one batch and mark the generation complete."""
    gen = batch_generation(base, batch_id)
    for name, df in parts.items():
        df.write.parquet(f"{gen}/{name}")
    workspace.mark_complete(spark, gen)


def latest_snapshot(spark: SparkSession, base: str, below: int | None = None) -> tuple[int, str] | None:
    """(last batch folded in, folder) of the newest complete snapshot covering only batches below ``below``."""
    for name in reversed(workspace.subfolders(spark, base, "snapshot=")):
        upto = int(name)
        if below is not None and upto >= below:
            continue
        gen = workspace.latest_generation(spark, f"{base}/snapshot={name}", marker=MARKER)
        if gen is not None:
            return upto, gen
    return None


def committed_batches(
    spark: SparkSession, base: str, below: int | None = None, after: int | None = None
) -> list[tuple[int, str]]:
    """(batch id, newest complete generation) of the batches after ``after`` and below ``below``."""
    out = []
    for name in workspace.subfolders(spark, base, "batch="):
        batch = int(name)
        if (below is not None and batch >= below) or (after is not None and batch <= after):
            continue
        gen = workspace.latest_generation(spark, f"{base}/batch={name}", marker=MARKER)
        if gen is not None:
            out.append((batch, gen))
    return out


def read_part(
    spark: SparkSession, base: str, part: str, schema: T.StructType, below: int | None = None
) -> DataFrame:
    """One part of the log up to (not including) batch ``below``: the newest snapshot, then later batches.

    Rows carry ``batch_id``; rows from a snapshot carry the last batch it folded in.
    """
    snapshot = latest_snapshot(spark, base, below)
    after = snapshot[0] if snapshot else None
    frames = []
    if snapshot is not None:
        frames.append(spark.read.schema(schema).parquet(f"{snapshot[1]}/{part}").withColumn("batch_id", F.lit(after).cast("long")))
    paths = [f"{gen}/{part}" for _, gen in committed_batches(spark, base, below, after)]
    if paths:
        frames.append(
            spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)", 1).cast("long"))
        )
    if not frames:
        # The limit tells Spark that there are no rows, so it plans no joins with them.
        return spark.createDataFrame([], schema).limit(0).withColumn("batch_id", F.lit(None).cast("long"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact_if_due(
    spark: SparkSession, base: str, batch_id: int, folds: dict[str, tuple[T.StructType, Callable[[DataFrame], DataFrame]]]
) -> None:
    """After batch ``batch_id`` is written, every ``COMPACT_EVERY`` batches, write the folded state as a snapshot.

    ``folds`` maps each part to its schema and a function that folds the
    part's rows (with ``batch_id``) into the rows of the snapshot.
    """
    if (batch_id + 1) % COMPACT_EVERY:
        return
    gen = workspace.new_generation(f"{base}/snapshot={batch_id:012d}")
    for part, (schema, fold) in folds.items():
        fold(read_part(spark, base, part, schema, below=batch_id + 1)).select(*schema.fieldNames()).write.parquet(
            f"{gen}/{part}"
        )
    workspace.mark_complete(spark, gen)


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """Fold update-mode output: per key, the values written by the latest batch."""
    values = [c for c in changes.columns if c not in key and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id"))
    return changes.groupBy(*key).agg(latest.alias("_v")).select(*key, "_v.*")


def run_to_end(start: Callable[[], object]) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait until it has processed everything."""
    query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
