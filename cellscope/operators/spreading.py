"""Tasks that stay the same size while the table grows.

An aggregate straight after a scan first gathers the groups of each scan task
in memory.  Where nearly every row is a group of its own that saves nothing,
and the memory grows with the part of the table that a task reads.  Rows that
are dealt out by their key first are grouped where they arrive, in as many
tasks as the table needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of the session log for each task.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks ``df`` needs, from its number of rows; each core gets one at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
