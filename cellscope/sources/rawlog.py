"""Parsing of raw tab-separated session-log lines.

A log line has at least 27 tab-separated fields.  The jobs read six of them
by position: 0 start and 1 end (epoch seconds as decimal text), 2 station id,
3 subscriber id (IMSI), 25 longitude and 26 latitude.  Extra fields are
ignored.  A missing, empty or non-numeric field becomes NULL, and every
operator drops the rows missing what it needs; ``strict=True`` instead fails
the job on the first unusable line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.text import decimal_field, field, is_decimal, seconds_text_to_ms, split_line, trim_space

MIN_FIELDS = 27
START, END, STATION, IMSI, LON, LAT = 0, 1, 2, 3, 25, 26

SESSION_FIELDS = ["start_ms", "end_ms", "station_id", "imsi", "lon", "lat"]


def _typed_fields(fields: Column) -> list[Column]:
    return [
        seconds_text_to_ms(field(fields, START)).alias("start_ms"),
        seconds_text_to_ms(field(fields, END)).alias("end_ms"),
        field(fields, STATION).alias("station_id"),
        field(fields, IMSI).alias("imsi"),
        decimal_field(field(fields, LON)).alias("lon"),
        decimal_field(field(fields, LAT)).alias("lat"),
    ]


def parse_sessions(lines: DataFrame, strict: bool = False, line_col: str = "line") -> DataFrame:
    """One row per input line with six typed session columns.

    Other columns of ``lines`` (such as ``path`` and ``line_no``) are kept in
    front.  Station and subscriber ids are taken exactly as written, inner
    spaces included.
    """
    keep = [c for c in lines.columns if c != line_col]
    # Split each line once; the typed fields then read the array.
    split = lines.select(*keep, split_line(line_col).alias("_fields"))
    parsed = _observed(split.select(*keep, *_typed_fields(F.col("_fields"))))
    if strict:
        bad = F.lit(False)
        for c in SESSION_FIELDS:
            bad = bad | F.col(c).isNull()
        where = F.concat_ws(":", *[F.col(c).cast("string") for c in keep]) if keep else F.lit("")
        guard = F.when(bad, F.raise_error(F.concat(F.lit("unusable log line "), where))).otherwise(F.lit(True))
        parsed = parsed.where(guard)
    return parsed


def _observed(parsed: DataFrame) -> DataFrame:
    """Count parsed lines and lines missing each field as observable metrics of the query.

    Besides reporting parse quality, the observation point keeps later
    filters on the typed columns from being pushed below it, so each line is
    split and parsed once instead of once per predicate.
    """
    metrics = [F.count(F.lit(1)).alias("lines")] + [
        F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in SESSION_FIELDS
    ]
    return parsed.observe(f"parsed_log_lines_{uuid.uuid4().hex[:12]}", *metrics)


def rejection_reason(line) -> Column:
    """First reason a line is unusable, or NULL.

    Checked in order: blank, short (fewer than 27 fields), bad_start and
    bad_end (no decimal number, or a time too large), bad_position (field 25 or 26), missing_id (field 2 or 3 empty).
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = trim_space(line)
    fields = F.split(trimmed, "\t", -1)

    def raw(i):
        return F.get(fields, F.lit(i))

    return (
        F.when(trimmed == F.lit(""), F.lit("blank"))
        .when(F.size(fields) < F.lit(MIN_FIELDS), F.lit("short"))
        .when(seconds_text_to_ms(raw(START)).isNull(), F.lit("bad_start"))
        .when(seconds_text_to_ms(raw(END)).isNull(), F.lit("bad_end"))
        .when(~is_decimal(raw(LON)) | ~is_decimal(raw(LAT)), F.lit("bad_position"))
        .when((raw(STATION) == F.lit("")) | (raw(IMSI) == F.lit("")), F.lit("missing_id"))
    )


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines the jobs cannot use: ``path, line_no, reason, line``."""
    return (
        lines.select("path", "line_no", rejection_reason(line_col).alias("reason"), F.col(line_col).alias("line"))
        .where(F.col("reason").isNotNull())
    )


def ingest_reason(line) -> Column:
    """Why a line is quarantined at ingest, or NULL when it is loaded."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = trim_space(line)
    fields = F.split(trimmed, "\t", -1)
    return (
        F.when(trimmed == F.lit(""), F.lit("blank"))
        .when(F.size(fields) < F.lit(MIN_FIELDS), F.lit("short"))
        .when(seconds_text_to_ms(F.get(fields, F.lit(START))).isNull(), F.lit("bad_start"))
    )


def typed_log_rows(lines: DataFrame, log_set: str, line_col: str = "line") -> DataFrame:
    """Usable lines as rows of the typed session table, labelled with ``log_set``.

    Outcome, retransmission flag and response time are not in the raw log
    and stay NULL.
    """
    usable = lines.where(ingest_reason(line_col).isNull()).select(split_line(line_col).alias("_fields"))
    return _observed(usable.select(
        *_typed_fields(F.col("_fields")),
        F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("boolean").alias("retransmitted"),
        F.lit(None).cast("int").alias("response_ms"),
        F.lit(log_set).alias("log_set"),
    ))


def quarantined_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines ingest does not load: ``path, line_no, reason, line``."""
    return (
        lines.select("path", "line_no", ingest_reason(line_col).alias("reason"), F.col(line_col).alias("line"))
        .where(F.col("reason").isNotNull())
    )
