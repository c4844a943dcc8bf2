"""Secrets in every version of every file, with a ledger of contents that were already scanned.

A version is a path and a text.  Its content is addressed by digest, so a text
under many paths, or one that comes back later, is one blob.  The ledger keeps,
for each blob, the rules it was scanned with and what they found.  A scan reads
only blobs that miss a rule, and tries only the rules they miss; findings then
go back to all paths of a blob.  A changed rule gets a new version number, which
makes its earlier scans count as missing.

The ledger is a folder of Parquet parts, one per scan.  A scan that stops
before its part is complete leaves no trace in the ledger and is done again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.sources.workspace import checkpointed, exists, new_generation, subfolders


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose part ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


#: Letters of the first kind match in either case.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, r"[0-9a-f]+", 24),
)

#: Spans count code points of the text, end exclusive.
LEDGER_SCHEMA = "digest binary, scanned array<string>, found array<struct<start: int, end: int, rule: string>>"
#: Rows that every task gets at most (about 100 MB); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Groups of one content's rows, so that copies in a third of all rows don't meet in one task.
SPREAD = 64


def find_spans(text: str, rule: Rule) -> Iterator[tuple[int, int]]:
    """Leftmost matches that don't overlap; short ones are dropped but still take up their text."""
    pattern = rule.pattern
    if rule.group == 0 and re.fullmatch(r"(\[[^\]]+\])\+", pattern):
        # A run of one class of characters is always taken whole, so short runs needn't become matches.
        pattern = f"{pattern[:-1]}{{{rule.least},}}"
    for match in re.finditer(pattern, text, re.ASCII):
        if match.end(rule.group) - match.start(rule.group) >= rule.least:
            yield match.span()


def _addressed(docs: DataFrame, *more: str) -> DataFrame:
    """Path and digest of each row; ``part`` deals the rows of one content to several groups."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("string").alias("path"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("part"),
        *more,
    )


def _to_rows(values: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the values of their digest, which go to each group of a content's rows first."""
    shared = rows.select("digest", "part").distinct().join(values, "digest")
    return rows.join(shared, ["digest", "part"], how)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all complete parts of a ledger."""
    parts = [f"{folder}/gen={name}" for name in subfolders(spark, folder, "gen=")]
    complete = [p for p in parts if exists(spark, f"{p}/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*complete)


def scan_new_blobs(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents of ``doc_id, text`` that miss a rule, add them to the ledger and return all its rows.

    A null text is an empty one.
    """
    spark = docs.sparkSession
    every, none = F.array(*[F.lit(r.name) for r in rules]), F.array().cast("array<string>")
    rows = _addressed(docs)
    # One path stands for each content; a null path only where there is no other.
    blobs = rows.groupBy("digest").agg(F.min("path").alias("first"), F.count(F.lit(1)).alias("n"))
    scanned = read_ledger(spark, ledger).select("digest", F.explode("scanned").alias("rule"))
    seen = scanned.groupBy("digest").agg(F.collect_set("rule").alias("seen"))
    todo = blobs.join(seen, "digest", "left").withColumn("missing", F.array_except(every, F.coalesce("seen", none)))
    # Most contents are new and have one row, which needs every rule; only the others are listed.
    others = todo.where((F.col("n") > 1) | (F.size("missing") < len(rules))).select("digest", "first", "missing")
    own = F.when(F.col("path").eqNullSafe(F.col("first")), F.col("missing")).otherwise(none)
    partly = checkpointed(
        _to_rows(others, rows).select(F.col("path").alias("_path"), F.col("digest").alias("_digest"), own.alias("missing"))
        .where(F.size("missing") < len(rules)).distinct()
    )
    if partly.count() <= BROADCAST_ROWS:
        partly = F.broadcast(partly)
    same = F.col("path").eqNullSafe(F.col("_path")) & (F.col("digest") == F.col("_digest"))
    texts = _addressed(docs, F.col("text").cast("string").alias("text")).join(partly, same, "left")
    unseen = texts.select("digest", "text", F.coalesce("missing", every).alias("missing")).where(F.size("missing") > 0)

    by_name = {r.name: r for r in rules}
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rule", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, missing in zip(batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py() or ""
                found.append([{"start": a, "end": b, "rule": name} for name in missing for a, b in find_spans(text, by_name[name])])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.list_(span))], ["digest", "scanned", "found"])

    unseen.mapInArrow(scan, LEDGER_SCHEMA).write.parquet(new_generation(ledger))
    return read_ledger(spark, ledger)


def secret_spans(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs``: ``start, end, kind`` by start, then by the order of the rules.

    ``ledger`` is a folder that keeps scans between runs.  Repeated rows and
    rows without an id have their findings too; other columns are ignored.
    """
    scans = scan_new_blobs(docs, ledger, rules)
    place = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = scans.select("digest", F.explode("found").alias("f")).where(F.col("f.rule").isin([r.name for r in rules]))
    ordered = F.struct(F.col("f.start"), F.element_at(place, F.col("f.rule")).alias("place"), F.col("f.end"))
    # A row given twice may be scanned twice; a set keeps one of each finding.
    blobs = found.groupBy("digest").agg(F.array_sort(F.collect_set(ordered)).alias("_spans"))
    named = F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["place"]).alias("kind")))
    none = F.array().cast("array<struct<start: int, end: int, kind: string>>")
    rows = _addressed(docs, "doc_id")
    return _to_rows(blobs.select("digest", named.alias("spans")), rows, "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
