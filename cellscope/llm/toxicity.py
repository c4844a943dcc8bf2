"""Toxicity scores by weak supervision.

Many simple voters each say "toxic" or nothing: one for every stem of a small
lexicon of insults, and one for every word or word beginning that the training
labels show far more often in toxic texts.  A generative model estimates how often
each voter speaks in toxic and in clean texts and how much voters repeat each
other, and gives every training text a probability.  A linear classifier
learns those probabilities and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.labelled import training_texts

#: Insults that vote without any label, by their first letters.
LEXICON = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathet", "worthl", "disgus", "clown", "imbec", "dumbas")
#: Lengths of the beginnings that may vote, beside whole words of any length.
STEM_LENGTHS = range(4, 13)
#: Of beginnings found in the same texts, the one nearest to this length votes: shorter ones meet
#: other words in new texts, and longer ones miss other endings.
USUAL_LENGTH = 6
#: Training texts at most, and voters at most.
TRAINING_ROWS = 12_000
VOTERS = 400
#: Evidence for a learned voter: a log-likelihood ratio that chance reaches about once in a million stems.
LEAST_EVIDENCE = 24.0
#: How often a given label is right.
TRUST = 0.95

#: Stems that a task counts before it hands them on; about 200 MB.
HELD_STEMS = 1_000_000

_words = re.compile(r"[^\W\d_]+").findall


def _ended_words(text: str | None) -> set[str]:
    """The text's words, each with a blank that marks its end."""
    return {f"{w} " for w in set(_words((text or "").lower()))}


def stems(text: str | None) -> set[str]:
    """The text's words, with a blank behind, and their beginnings in the lengths voters have."""
    words = _ended_words(text)
    return words.union(*({w[:n] for w in words} for n in STEM_LENGTHS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _stem_counts(texts: DataFrame) -> DataFrame:
    """``stem, toxic, clean``: the number of training texts of each label that have a stem."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            every = list(found[0].keys() | found[1].keys())
            columns = [pa.array(every, pa.string()), *(pa.array([found[y][s] for s in every], pa.int64()) for y in (1, 0))]
            return pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "clean"])

        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found[label].update(stems(text))
                if len(found[0]) + len(found[1]) >= HELD_STEMS:
                    yield counted()
                    found = (Counter(), Counter())
        yield counted()

    parts = texts.select("text", "label").mapInArrow(run, "stem string, toxic long, clean long")
    return parts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _one_of_same_texts(found: DataFrame) -> DataFrame:
    """``stem, toxic, clean`` without beginnings of a word that are found in the same texts as another one of it.

    All texts with a stem have its beginnings too, so equal counts mean the same texts.
    """

    def nearest(stems: Column, root: Column) -> Column:
        same = F.filter(stems, lambda s: s.startswith(root))
        return F.array_min(F.transform(same, lambda s: F.struct(F.abs(F.length(s) - USUAL_LENGTH), F.length(s), s.alias("stem"))))["stem"]

    groups = found.groupBy("toxic", "clean", F.substring("stem", 1, min(STEM_LENGTHS))).agg(F.collect_list("stem").alias("stems"))
    roots = F.filter("stems", lambda s: ~F.exists("stems", lambda r: (r != s) & s.startswith(r)))
    return groups.select("toxic", "clean", F.explode(F.transform(roots, lambda r: nearest(F.col("stems"), r))).alias("stem"))


def learned_voters(texts: DataFrame, most: int = VOTERS) -> list[str]:
    """Stems that toxic training texts have far more often than clean ones, the clearest first."""
    n = texts.agg(F.sum("label"), F.count("label")).first()
    toxic, clean = n[0] or 0, n[1] - (n[0] or 0)
    if not toxic or not clean:
        return []
    share = toxic / (toxic + clean)
    total = F.col("toxic") + F.col("clean")

    def part(k: Column, p: float) -> Column:
        return F.when(k > 0, k * F.log(k / total / p)).otherwise(0.0)

    evidence = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    clear = _stem_counts(texts).where((F.col("toxic") * clean > 9 * F.col("clean") * toxic) & (evidence >= LEAST_EVIDENCE))
    best = _one_of_same_texts(clear).orderBy(evidence.desc(), "stem").limit(most)
    return [r.stem for r in best.collect()]


def label_model(votes: np.ndarray, given: np.ndarray, trust: float = TRUST, tolerance: float = 1e-5) -> np.ndarray:
    """Posterior probability of the toxic class for each row of a 0/1 vote matrix.

    Expectation maximisation from the ``given`` 0/1 labels, each of which stays
    as one more vote, right with probability ``trust``; it ties the classes to
    their meaning, and clear votes outvote a wrong one.  Voters that
    still go together once the class is known tell the same thing twice, so
    each voter's evidence is divided by its correlations with all of them.
    """
    q = np.where(given > 0, trust, 1 - trust)
    label_vote = np.log(q / (1 - q))
    last = None
    while last is None or np.abs(q - last).max() > tolerance:
        rates = [(p @ votes + 0.1) / (p.sum() + 1.0) for p in (q, 1 - q)]
        rest = votes - np.outer(q, rates[0]) - np.outer(1 - q, rates[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = (rest.T @ rest) / len(rest) / np.outer(spread, spread)
        repeats = np.maximum(1.0, np.clip(correlation, 0, 1).sum(axis=0))
        spoken = np.log(rates[0] / rates[1]) / repeats
        silent = np.log((1 - rates[0]) / (1 - rates[1])) / repeats
        new = _sigmoid(label_vote + np.log(q.mean() / (1 - q.mean())) + votes @ spoken + (1 - votes) @ silent)
        # Half steps can't swing between two states for ever.
        last, q = q, (q + new) / 2
    return q


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression on probabilities by Newton's method; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (p - target) + ridge @ w)
    return w


@dataclass
class ToxicityModel:
    """Voters in order, a weight for each, one for having any, and a constant."""

    voters: list[str]
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        known = self.__dict__.setdefault("_known", dict(zip(self.voters, self.weights)))
        heads = self.__dict__.setdefault("_heads", {v[: min(STEM_LENGTHS)] for v in self.voters})
        near = [w for w in _ended_words(text) if w[: min(STEM_LENGTHS)] in heads]
        found = {s for w in near for s in (w, *(w[:n] for n in STEM_LENGTHS)) if s in known}
        return float(_sigmoid(sum(known[s] for s in found) + self.weights[-2] * bool(found) + self.weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on at most ``most`` labelled texts, none of the held-out fold.

    Without labels of both classes only the fixed lexicon votes.
    """
    texts = training_texts(docs, labels, "toxic", most)
    voters = sorted({*LEXICON, *learned_voters(texts)})
    place = {s: i for i, s in enumerate(voters)}

    @F.pandas_udf("array<int>")
    def speaking(column: pd.Series) -> pd.Series:
        return column.map(lambda t: sorted(place[s] for s in stems(t) & place.keys()))

    rows = texts.select("label", speaking("text").alias("votes")).collect()  # at most `most` short rows
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, row.votes] = 1
    given = np.array([r.label for r in rows], dtype=float)
    any_vote = votes.any(axis=1)[:, None]
    if len(set(given)) < 2:
        # As if one text in ten were toxic and had one of the insults.
        weights = np.append(np.full(len(voters), 1.0), [3.0, -3.0])
    else:
        weights = fit_linear(np.hstack([votes, any_vote]), label_model(votes, given))
    return ToxicityModel(voters, weights)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a whole text is toxic; an empty or null text has no voter and gets the lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(F.coalesce(F.col(text).cast("string"), F.lit("")))
