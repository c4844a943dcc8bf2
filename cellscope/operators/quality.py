"""Data-quality operators for the session log: collapsing re-deliveries and counting defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.geo import in_box
from cellscope.functions.timecols import local_wallclock
from cellscope.operators.spreading import tasks_for

RECORD_COLUMNS = [c for c in schemas.CONN_LOG_COLUMNS if c != "log_set"]


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per record: rows equal in every column but ``log_set`` collapse (NULL equals NULL).

    The surviving ``log_set`` is the least of the copies as text, i.e. the
    set the record was first delivered in.  A partial aggregate collapses
    copies on the map side, so a record repeated many times costs one row
    per map task in the shuffle.
    """
    return sessions.groupBy(*RECORD_COLUMNS).agg(F.min("log_set").alias("log_set"))


def log_defect_counts(sessions: DataFrame, tz: str = schemas.DEFAULT_TZ, year: int = 2012) -> DataFrame:
    """Per log set: rows and counts of each kind of defect.

    A log set named ``SETmmdd`` holds the records of local day ``year-mm-dd``;
    a row that starts on an earlier local day arrived late.  Repeats are
    rows minus distinct rows (all columns).
    """
    start, end = F.col("start_ms"), F.col("end_ms")
    set_day = F.make_date(
        F.lit(year), F.substring("log_set", 4, 2).try_cast("int"), F.substring("log_set", 6, 2).try_cast("int")
    )
    flags = {
        "n_null_end": end.isNull(),
        "n_reversed": end < start,
        "n_zero_length": end == start,
        "n_missing_position": F.col("lon").isNull() | F.col("lat").isNull(),
        "n_outside_city": F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & ~in_box("lon", "lat", schemas.CITY_BOX),
        "n_missing_id": F.col("station_id").isNull() | F.col("imsi").isNull(),
        "n_late": local_wallclock("start_ms", tz).cast("date") < set_day,
    }
    # Copies share every column, hence every flag: count each distinct row once
    # with its multiplicity, so the repeat count needs no second pass.  Nearly
    # every row is distinct, so copies are brought together before they are counted.
    dealt = sessions.repartition(tasks_for(sessions), "start_ms", "imsi")
    distinct_rows = dealt.groupBy(*schemas.CONN_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    per_set = distinct_rows.groupBy("log_set").agg(
        F.sum(copies).cast("long").alias("n_rows"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        *[
            F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("long").alias(name)
            for name, cond in flags.items()
        ],
    )
    return per_set
