"""Total orders, ranks and top-k without funnelling a whole table into one task.

``top_k`` is Spark's distributed top-k (each partition keeps k rows).
``global_rank`` numbers every row of a total order: rows are range-partitioned
by the order, numbered inside each partition, and offset by the row counts of
the partitions before them (one small row per partition), which is how a
sorted table is numbered at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.sources.workspace import checkpointed


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of a total order, optionally numbered from 1."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # At most k rows reach this window.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def nth(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The row at 1-based position ``n`` of a total order; empty when there are fewer rows."""
    if n < 1:
        raise ValueError("positions start at 1")
    return df.orderBy(*order).offset(n - 1).limit(1)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", kind: str = "int") -> DataFrame:
    """Every row with its 1-based position in a total order (ties must be broken by ``order``).

    Range boundaries come from a sample, so partitioning twice may cut at
    other places.  The sorted partitions are therefore numbered as they are
    written, by a reliable checkpoint, and the offsets read them from there.
    """
    part = "_rank_part"
    # The id counts the rows of a partition in its lower 33 bits.
    ranged = checkpointed(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({part: F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    )
    local = ranged.withColumn("_pos", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    sizes = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total over partitions is tiny.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), part)
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast(kind))
        .drop(part, "_pos", "_offset")
    )
