"""Hard negatives against a search of all pairs, and the curve and bounds behind them."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.llm import hard_negatives as hn
from cellscope.llm.queries import mined_negatives


def brute(rows, is_anchor, positives=5, negatives=10):
    """``rows`` are ``(id, label, whole numbers)``."""
    out = []
    for anchor, label, v in rows:
        if not is_anchor(anchor):
            continue
        scores = [(-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in rows if i != anchor]
        for p, positive in sorted((s, i) for s, i, l in scores if l == label)[:positives]:
            fits = sorted((s, i) for s, i, l in scores if l != label and 30 * -p <= 100 * -s <= 90 * -p)
            out += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fits[:negatives])]
    return sorted(out)


def scaled(vector):
    return [math.floor(256 * float(x)) for x in vector]


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_blocks_and_ties(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, int(i % 4), (centres[i % 6] + rng.normal(size=8) / 3).round(1).tolist()) for i in range(400)]
    vectors += [(1000 + i, i % 2, [0.5] * 8) for i in range(60)]  # one vector many times: all scores tie
    odd = [(2000, None, [1.0] * 8), (2001, 1, None), (2002, 1, [float("nan")] * 8), (2003, 1, [None] * 8), (2010, 1, [0.0] * 8), (2020, 2, [3.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, label int, embedding array<float>").withColumn("v", F.lit("x")).repartition(4)
    rows = hn.usable(df, "vec_id", "embedding", "label")
    whole = [(i, l, scaled(v)) for i, l, v in [*vectors, *odd[4:]]]
    want = brute([(i, l, scaled(np.float32(v))) for i, l, v in [*vectors, *odd[4:]]], lambda i: i % 10 == 0)
    assert len(whole) == rows.count() and len(want) > 500
    assert found(hn.hard_negatives(rows, F.col("id") % 10 == 0, block_rows=16)) == want
    assert hn.hard_negatives(rows.limit(0), F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_negatives_of_the_embeddings(spark, data_root, folder):
    table = spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet")).collect()
    rows = []
    for r in table:
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, scaled(r.embedding)))
    assert found(mined_negatives(spark, os.path.join(data_root, folder))) == brute(rows, lambda i: i % 100 == 0)


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), axis=-1).reshape(-1, dims)
    keys = [k.tobytes() for k in hn.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_are_not_read(spark, tmp_path):
    """Two far clusters: anchors of one need no block of the other for their positives."""
    near = [(i, 1, [100 + i % 3, 100]) for i in range(64)]
    far = [(100 + i, 1, [-100 - i % 3, -100]) for i in range(64)]
    rows = spark.createDataFrame(near + far, "id long, label long, v array<int>")
    files = [r.asDict() for r in hn.write_blocks(rows.coalesce(1), str(tmp_path / "blocks"), 2, 102, 16).collect()]
    anchors, best = np.array([[100.0, 100.0]]), hn.Best(1, 5)
    infinite = np.array([np.inf])
    read = hn._search(files, anchors, np.array([0]), best, -infinite, infinite, lambda g, labels, ids: np.ones((len(g), len(ids)), bool))
    assert len(best.id) == 5 and read <= sum(f["n_blocks"] for f in files) / 2
    assert (best.id < 64).all()
