"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote, so a run that stops loses one
stage at most, and no stage computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.llm import queries
from cellscope.llm.files import new_folder

STAGES = [
    ("quality", queries.keep_good),
    ("exact copies", queries.keep_distinct),
    ("near duplicates", queries.keep_dissimilar),
    ("mixture", queries.mix_sources),
    ("packing", queries.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the packed pieces."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={k}")
        docs = spark.read.parquet(f"{folder}/stage={k}")
    return docs
