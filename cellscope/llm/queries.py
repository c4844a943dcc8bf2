"""The training-data operators applied to a folder of tables.

``documents`` has ``doc_id, text, lang, source, n_chars``; ``labels`` has
``doc_id, quality, toxic``; ``pages`` has ``page_id, url, html``.  The folder
of tokenizer files is an argument and defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import alignment, compression, exact_dedup, hard_negatives, mixing, near_dedup, packing, quality, secrets, token_counts, token_files, toxicity, warc
from cellscope.llm.files import new_folder
from cellscope.llm.labelled import held_out
from cellscope.llm.tokens import MEMO_WORDS

TOXIC_FROM = 0.5
GOOD_FROM = 0.3
#: Words remembered while packing in a pipeline, whose earlier stages have already filled the executors' heaps.
PIPELINE_MEMO_WORDS = 150_000

#: Exact copies: of equal texts the row with the largest id stays.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def compression_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it compresses like prose."""
    return compression.compression_rules(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text, the one with the largest id."""
    groups = exact_dedup.digest_groups(_table(spark, data_dir, "documents"), "doc_id", F.col("text"), keep_largest=True)
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, and what reading them back finds."""
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    archives = warc.write_archives(_table(spark, data_dir, "pages"), new_folder(spark, "warc"), date)
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens; one row per piece."""
    return _packed(_table(spark, data_dir, "documents"), tokenizer_dir, end_id)


def _packed(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 2, memo_words: int = MEMO_WORDS) -> DataFrame:
    pieces = packing.pack_texts(docs, _tokenizer(tokenizer_dir, "word_bpe_49k.json"), end_id, memo_words=memo_words)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of every document when sources are interleaved to flattened shares of their volume."""
    return mixing.mixed(_table(spark, data_dir, "documents"))


def token_files_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 0) -> DataFrame:
    """All documents' token ids written to binary files in the shared folder, and what reading them back finds."""
    path = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), new_folder(spark, "tokens"), path, end_id)
    n_tokens = (F.octet_length("tokens") / 4).cast("long")
    return token_files.read_token_files(files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def _scored(docs: DataFrame, score, least: float) -> DataFrame:
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, from a model fitted outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels"))
    return _scored(docs, toxicity.toxicity_score(model), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, from a model fitted outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train_quality(docs, _table(spark, data_dir, "labels"))
    return _scored(docs, quality.quality_score(model), GOOD_FROM)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens under the unigram reading of a 32k piece vocabulary."""
    return token_counts.with_token_counts(_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by runs of four words and a similarity of 0.8."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how common its pairs of tokens are."""
    paths = [_tokenizer(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.aligned(_table(spark, data_dir, "documents"), *paths)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one vector in a hundred; a seventh of the labels are wrong on purpose, as in noisy training data."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", noisy.alias("label"))
    return hard_negatives.hard_negatives(hard_negatives.usable(vectors, "vec_id", "embedding", "label"), F.col("id") % 100 == 0)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where they are, by a ledger of its own for this run."""
    found = secrets.secret_spans(_table(spark, data_dir, "documents"), new_folder(spark, "secrets"))

    def n(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", n("assign"), n("access"), n("hex"), F.sha2(joined.cast("binary"), 256).alias("base_sha256"), joined.alias("spans"))


# Steps of a corpus pipeline: documents in, documents out, but for the last.


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return quality.good_documents(docs, _table(spark, data_dir, "labels"), GOOD_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in the order of the mixture."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences that follow the mixture.

    Files are read in any order, so the documents are sorted by their slots
    again; the same documents always have the same ones.
    """
    return _packed(mixing.in_mixed_order(docs), memo_words=PIPELINE_MEMO_WORDS)
