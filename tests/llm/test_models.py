"""Toxicity and quality models on held-out texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.llm import quality, toxicity
from cellscope.llm.labelled import held_out

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """600 made-up texts: a tenth are insulting, in two invented dialects, and a sixth are junk."""
    rng = random.Random(5)
    syllables = ["ta", "ri", "mon", "el", "sa", "ver", "lo", "din", "ka", "pe", "us", "an"]
    docs, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(rng.randint(30, 200))]
        toxic, junk = i % 10 == 3, i % 6 == 1
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["grobnik", "grobnika"] if i % 4 == 1 else ["idiot", "zwelfed"])
        if junk:
            words = [w + rng.choice(["%%%", "$$$", "##"]) for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(900, None), (901, ""), (902, "x" * 200_000)]
    labels += [(900, 1, 0), (901, None, None), (5000, 1, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, LABELS)


def accuracy(docs, labels, score, label, least):
    rows = (
        docs.select("doc_id", score.alias("score")).join(labels, "doc_id")
        .where(held_out(F.col("doc_id")) & F.col(label).isNotNull()).select("score", label).collect()
    )
    assert len(rows) > 80
    return sum((r.score >= least) == bool(r[label]) for r in rows) / len(rows)


def test_toxicity_on_held_out_texts(spark, labelled):
    docs, labels = labelled
    model = toxicity.train_toxicity(docs, labels)
    assert {"grobni", "zwelfe"} <= set(model.voters)
    score = toxicity.toxicity_score(model)
    assert accuracy(docs, labels, score, "toxic", 0.5) >= 0.97
    assert all(0 <= r[0] <= 1 for r in docs.select(score).collect())


def test_toxic_words_that_differ_late_or_are_short(spark):
    """Made-up words: all texts share their first letters, and only the ends or whole short words tell."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [f"unverand{rng.choice(['al', 'em', 'is'])}{rng.choice(['a', 'e', 'o'])}" for _ in range(30)]
        if i % 6 == 0:
            words[7] = rng.choice(["unverandokrel", "unverandokrels"]) if i % 4 else "gub"
        elif i % 6 == 1:
            words[7] = "gubernat"
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    # One voter of the many beginnings found in the same texts, and one for each whole word.
    assert set(model.voters) - set(toxicity.LEXICON) == {"gub ", "unverando", "unverandokrel ", "unverandokrels "}
    assert accuracy(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), toxicity.toxicity_score(model), "toxic", 0.5) == 1


def test_quality_on_held_out_texts(spark, labelled):
    docs, labels = labelled
    model = quality.train_quality(docs, labels)
    score = quality.quality_score(model)
    assert accuracy(docs, labels, score, "quality", 0.3) >= 0.97
    assert all(0 <= r[0] <= 1 for r in docs.select(score).collect())
    assert quality.good_documents(docs, labels).columns == docs.columns


def test_models_without_labels(spark, labelled):
    docs, labels = labelled
    none = labels.limit(0)
    model = toxicity.train_toxicity(docs, none)
    assert model.score("you idiot") > 0.5 > model.score("a fine day") and model.score(None) < 0.5
    assert quality.good_documents(docs, none).count() == docs.count()
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_label_model_outvotes_a_wrong_label():
    """Three honest voters, one that repeats the first, and a row whose given label is wrong."""
    rng = np.random.default_rng(1)
    truth = rng.random(2000) < 0.2
    honest = np.stack([truth & (rng.random(2000) < 0.8) for _ in range(3)], axis=1)
    votes = np.hstack([honest, honest[:, :1], rng.random((2000, 1)) < 0.1]).astype(float)
    given = truth.astype(float)
    wrong = np.flatnonzero(honest.all(axis=1))[:20]
    given[wrong] = 0
    posterior = toxicity.label_model(votes, given)
    assert (posterior[wrong] > 0.9).all()
    assert ((posterior > 0.5) == truth).mean() > 0.97


def test_every_place_of_a_long_text_counts():
    """A filter's response doesn't depend on where chunks begin."""
    model = quality.QualityModel.random()
    rng = np.random.default_rng(2)
    data = rng.integers(97, 122, 50_001, dtype=np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(quality.padded(data), quality.WIDTH)[:: quality.STRIDE]
    slow = np.maximum((model.bytes[rows].reshape(len(rows), -1) @ model.filters + model.bias).max(axis=0), 0)
    assert np.allclose(model.pooled(data, block=quality.CHUNK_PLACES * 3).max(axis=0), slow, atol=1e-4)


def test_training_takes_few_chunks_from_all_over_a_text():
    assert quality.random_chunks("") == [b""]
    assert quality.random_chunks("é" * 300) == [("é" * 300).encode()[:518], ("é" * 300).encode()[512:]]
    text = "".join(f"{i:08}" for i in range(200_000))
    chunks = quality.random_chunks(text)
    assert len(chunks) == quality.TEXT_CHUNKS and chunks == quality.random_chunks(text)
    starts = [int(c[:8]) * 8 for c in chunks]
    assert all(s % 512 == 0 and text[s : s + quality.SPAN].encode() == c for s, c in zip(starts, chunks))
    assert min(starts) < len(text) / 3 and max(starts) > len(text) / 3 * 2


def test_gradient_matches_differences():
    model = quality.QualityModel.random(3)
    rng = np.random.default_rng(4)
    span = (quality.CHUNK_PLACES - 1) * quality.STRIDE + quality.WIDTH
    chunks, owner = rng.integers(0, 256, (5, span), dtype=np.uint8), np.array([0, 0, 1, 2, 2])
    label = np.array([0, 1, 1], dtype=np.float32)
    for name in ("bytes", "filters", "bias", "mean", "top", "constant"):
        setattr(model, name, getattr(model, name).astype(np.float64))

    def loss():
        total = 0.0
        for i, y in enumerate(label):
            places = [np.lib.stride_tricks.sliding_window_view(c, quality.WIDTH)[:: quality.STRIDE] for c in chunks[owner == i]]
            pooled = np.array([np.maximum((model.bytes[p].reshape(len(p), -1) @ model.filters + model.bias).max(axis=0), 0) for p in places])
            z = (pooled.mean(axis=0) @ model.mean + pooled.max(axis=0) @ model.top + model.constant).item()
            total += np.log1p(np.exp(-z if y else z))
        return total / len(label)

    for name, gradient in zip(("bytes", "filters", "bias", "mean", "top", "constant"), quality._step(model, chunks, owner, label)):
        values = getattr(model, name)
        for at in rng.integers(0, values.size, 6):
            old = values.flat[at]
            values.flat[at] = old + 1e-6
            up = loss()
            values.flat[at] = old - 1e-6
            down = loss()
            values.flat[at] = old
            assert abs((up - down) / 2e-6 - gradient.flat[at]) < 1e-5
