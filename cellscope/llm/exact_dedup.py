"""Exact de-duplication by a tree-merge of sorted digest runs.

Rows are dealt to runs by their id.  Each run holds one entry per digest: the
identifier that stays and the number of rows.  In every round a fixed number
of neighbouring runs merge into one, and entries of equal digest combine, so
a text with copies in a third of all rows adds one entry per run and never
meets in one task.  Each run is itself spread over tasks by digest.  The
results go back down to the first runs and from there to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs at the start, and runs that merge into one in a round.
RUNS = 1024
FAN_IN = 32


def merge_runs(entries: DataFrame, keep_largest: bool) -> DataFrame:
    """Entries of equal run and digest as one.

    The identifier travels in a struct, for which Spark sorts entries by key
    and merges the sorted runs instead of hashing them.
    """
    pick = F.max if keep_largest else F.min
    return entries.groupBy("run", "digest", "n_bytes").agg(pick("keep").alias("keep"), F.sum("copies").alias("copies"))


def digest_groups(
    rows: DataFrame, id_col: str, text: Column, keep_largest: bool = False, runs: int = RUNS, fan_in: int = FAN_IN
) -> DataFrame:
    """Every row's ``id``, ``digest`` (SHA-256 in hex), ``n_bytes``, ``keep_id`` and ``group_size``.

    Rows are equal when digest and length in bytes agree; of a group the
    smallest (or largest) id stays.  A null text counts as empty; a null id
    stays only where a group has no other.  Repeated ids count once a row.
    """
    content = F.coalesce(text.cast("string"), F.lit(""))
    leaves = rows.select(
        F.col(id_col).alias("id"),
        F.sha2(content.cast("binary"), 256).alias("digest"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        F.pmod(F.xxhash64(id_col), F.lit(runs)).alias("run"),
    )
    first = merged = merge_runs(
        leaves.select("run", "digest", "n_bytes", F.struct(F.col("id").alias("id")).alias("keep"), F.lit(1).cast("long").alias("copies"))
        # A null id must lose against any other, whichever end is kept.
        .withColumn("keep", F.when(F.col("keep.id").isNotNull(), F.col("keep"))),
        keep_largest,
    )
    width = 1
    while width < runs:
        width *= fan_in
        merged = merge_runs(merged.withColumn("run", F.floor(F.col("run") / fan_in)), keep_largest)
    root = merged.select("digest", "n_bytes", F.col("keep.id").alias("keep_id"), F.col("copies").alias("group_size"))
    # Down again: to each first run's entry, at most one per run and digest, then to the run's rows.
    shared = first.select("run", "digest", "n_bytes").join(root, ["digest", "n_bytes"])
    return leaves.join(shared, ["run", "digest", "n_bytes"]).select("id", "digest", "n_bytes", "keep_id", "group_size")


def drop_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """``docs`` with one row for each distinct text; rows that repeat the kept id go too."""
    groups = digest_groups(docs, "doc_id", F.col("text"), keep_largest)
    stay = groups.where(F.col("id").eqNullSafe(F.col("keep_id"))).select(F.col("id").alias("_kept_id"), F.col("digest").alias("_kept"))
    # By digest too, for an id may repeat with another text.
    same_text = F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary"), 256) == stay["_kept"]
    found = docs.join(stay, docs["doc_id"].eqNullSafe(stay["_kept_id"]) & same_text, "left_semi")
    return found.dropDuplicates(["doc_id", "text"])
