import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A documents table from texts, or from ``(doc_id, text)`` pairs; sources alternate."""

    def build(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, None, None if i is None else f"s{i % 3}", None) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture
def clashing():
    """Adds columns whose names operators might use themselves."""

    def add(df):
        from pyspark.sql import functions as F

        names = ("id", "run", "digest", "keep", "keep_id", "label", "_id", "_slot", "slot", "pool", "tokens", "score", "bucket", "n_bytes", "kept")
        return df.withColumns({n: F.lit("x") for n in names if n not in df.columns})

    return add


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def prose():
    """Made-up prose: words drawn from a fixed list by a seed."""

    def write(n_words, seed=0):
        import random

        rng = random.Random(seed)
        syllables = ["ta", "ri", "mon", "el", "sa", "ver", "lo", "din", "ka", "pe", "us", "an"]
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)]
        return " ".join(words)

    return write
