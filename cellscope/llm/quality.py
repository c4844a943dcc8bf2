"""Quality scores by a small convolutional network over bytes, in numpy.

Each byte has a learned vector and each filter reads a few neighbouring
bytes.  A document is covered by chunks that overlap by a filter's width; a
chunk keeps the strongest response of each filter.  The mean and the maximum
over chunks give one probability for the whole document.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.labelled import training_texts

DIM, WIDTH, FILTERS, STRIDE = 8, 8, 32, 2
#: Places of a filter in a chunk; a chunk covers twice as many bytes, and a filter's width more.
CHUNK_PLACES = 256
SPAN = (CHUNK_PLACES - 1) * STRIDE + WIDTH
#: Training texts at most, and chunks that are kept of each: 33 MB in all.
TRAINING_ROWS = 4000
TEXT_CHUNKS = 16
#: Chunks of a text in a training step, and passes over the texts.
STEP_CHUNKS = 4
EPOCHS = 8


@dataclass
class QualityModel:
    """Parameters of the network."""

    bytes: np.ndarray  # 256 x DIM
    filters: np.ndarray  # WIDTH * DIM x FILTERS
    bias: np.ndarray
    mean: np.ndarray  # weight of each filter's mean over chunks
    top: np.ndarray  # weight of its maximum over chunks
    constant: np.ndarray

    @classmethod
    def random(cls, seed: int = 7) -> QualityModel:
        draw = np.random.default_rng(seed).normal
        shapes = ((256, DIM, 0.5), (WIDTH * DIM, FILTERS, 0.15), (1, FILTERS, 0.0), (FILTERS, 1, 0.1), (FILTERS, 1, 0.1), (1, 1, 0.0))
        return cls(*(draw(0, 1, (a, b)).astype(np.float32) * np.float32(s) for a, b, s in shapes))

    def windows(self, data: np.ndarray) -> np.ndarray:
        """The vectors below each place of the filters, one row a place."""
        rows = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[::STRIDE]
        return self.bytes[rows].reshape(len(rows), -1)

    def pooled(self, data: np.ndarray, block: int = 64 * CHUNK_PLACES) -> np.ndarray:
        """Strongest response of each filter in each chunk of a text's bytes."""
        data = padded(data)
        places = (len(data) - WIDTH) // STRIDE + 1
        found = []
        for at in range(0, places, block):  # whole chunks at a time bound the memory
            upto = min(at + block, places)
            vectors = self.bytes[data[at * STRIDE : (upto - 1) * STRIDE + WIDTH]]
            size = vectors.itemsize
            shape, steps = (upto - at, WIDTH * DIM), (STRIDE * DIM * size, size)
            response = np.ascontiguousarray(np.lib.stride_tricks.as_strided(vectors, shape, steps)) @ self.filters
            found.append(np.maximum.reduceat(response, np.arange(0, upto - at, CHUNK_PLACES), axis=0))
        return np.maximum(np.vstack(found) + self.bias, 0)

    def score(self, text: str) -> float:
        pooled = self.pooled(np.frombuffer(text.encode(), np.uint8))
        return float(_sigmoid(pooled.mean(axis=0) @ self.mean + pooled.max(axis=0) @ self.top + self.constant)[0, 0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(data: np.ndarray) -> np.ndarray:
    """The bytes with zeros behind, so that the last place of a filter reaches past the end."""
    short = max(WIDTH - len(data), 0)
    return np.append(data, np.zeros(short or (len(data) - WIDTH) % STRIDE, np.uint8))


def random_chunks(text: str, most: int = TEXT_CHUNKS) -> list[bytes]:
    """At most ``most`` chunks from anywhere in a text, the same ones each time."""
    data = text.encode()
    starts = range(0, max(len(data), 1), CHUNK_PLACES * STRIDE)
    if len(starts) > most:
        starts = np.random.default_rng(zlib.crc32(data)).choice(len(starts), most, replace=False) * starts.step
    return [data[at : at + SPAN] for at in starts]


def _step(model: QualityModel, chunks: np.ndarray, owner: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss for documents given as chunks of equal length, sorted by ``owner``."""
    n, places = len(label), CHUNK_PLACES
    below = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]  # chunk, place, width
    vectors = model.bytes[below].reshape(len(chunks) * places, -1)
    response = (vectors @ model.filters).reshape(len(chunks), places, FILTERS)
    where = response.argmax(axis=1)
    raw = np.take_along_axis(response, where[:, None], axis=1)[:, 0] + model.bias
    pooled = np.maximum(raw, 0)
    starts = np.searchsorted(owner, np.arange(n))
    counts = np.diff(np.append(starts, len(chunks)))[:, None]
    mean, top = np.add.reduceat(pooled, starts) / counts, np.maximum.reduceat(pooled, starts)
    error = (_sigmoid(mean @ model.mean + top @ model.top + model.constant) - label[:, None]) / n
    from_mean = (error / counts) @ model.mean.T
    from_top = (error @ model.top.T)[owner] * (pooled == top[owner])
    back = (from_mean[owner] + from_top) * (raw > 0)  # chunk, filter
    seen = vectors.reshape(len(chunks), places, -1)[np.arange(len(chunks))[:, None], where]  # chunk, filter, width * dim
    to_filters = np.einsum("cf,cfk->kf", back, seen)
    to_bytes = np.zeros_like(model.bytes)
    read = below[np.arange(len(chunks))[:, None], where]  # chunk, filter, width
    np.add.at(to_bytes, read, back[..., None, None] * model.filters.T.reshape(FILTERS, WIDTH, DIM))
    return [to_bytes, to_filters, back.sum(axis=0, keepdims=True), mean.T @ error, top.T @ error, error.sum(keepdims=True).reshape(1, 1)]


def fit(texts: list[list[bytes]], labels: list[int], epochs: int = EPOCHS, batch: int = 64, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Train by Adam on texts given as chunks; each step sees a few of each text, and classes weigh alike in number."""
    model, rng = QualityModel.random(seed), np.random.default_rng(seed)
    label = np.array(labels, dtype=np.float32)
    if len(set(labels)) < 2:  # nothing to tell apart: everything has the only label, or is good
        model.mean[:], model.top[:], model.constant[:] = 0, 0, 3.0 if label.all() else -3.0
        return model
    names = [f.name for f in fields(model)]
    first, second = ([np.zeros_like(getattr(model, n)) for n in names] for _ in range(2))
    classes, t = [np.flatnonzero(label == y) for y in (0, 1)], 0
    for _ in range(max(epochs * len(texts) // batch, 150)):
        drawn = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        chunks, owner = [], []
        for i, d in enumerate(drawn):
            for k in rng.permutation(len(texts[d]))[:STEP_CHUNKS]:
                chunks.append(np.frombuffer(texts[d][k].ljust(SPAN, b"\0"), np.uint8))
                owner.append(i)
        t += 1
        for k, g in enumerate(_step(model, np.array(chunks), np.array(owner), label[drawn])):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            move = first[k] / (1 - 0.9**t) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)
            getattr(model, names[k])[:] -= (rate * move).astype(np.float32)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """Fit the network on at most ``most`` labelled texts, none of the held-out fold.

    The executors choose the chunks, so no whole text reaches the driver.
    """

    @F.pandas_udf("array<binary>")
    def chosen(texts: pd.Series) -> pd.Series:
        return texts.map(random_chunks)

    rows = training_texts(docs, labels, "quality", most).select("doc_id", "label", chosen("text").alias("chunks")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit([[bytes(c) for c in r.chunks] for r in rows], [r.label for r in rows])


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability that a whole text is of good quality; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(F.coalesce(F.col(text).cast("string"), F.lit("")))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``least``."""
    return docs.where(quality_score(train_quality(docs, labels)) >= least)
