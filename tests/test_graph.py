"""Graph queries against plain-Python versions of the same algorithms."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellscope.operators import graph
from cellscope.plans import analytics
from cellscope.plans.mobility import STATION_HOPS_SQL
from oracle import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _hop_pairs(folder):
    return duck(folder).execute(f"SELECT src, dst FROM ({STATION_HOPS_SQL})").fetchall()


def test_components_match_union_find(spark, folder):
    counts = defaultdict(int)
    for s, d in _hop_pairs(folder):
        if s != d:
            counts[tuple(sorted((s, d)))] += 1
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), n in counts.items():
        if n >= 5:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for v in parent}
    got = {r.station_id: r.component for r in analytics.movement_components(spark, folder).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, folder):
    pairs = _hop_pairs(folder)
    nodes = sorted({s for s, _ in pairs} | {d for _, d in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d in pairs:
        if s != d:
            w[idx[s], idx[d]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r_new = 0.15 / n + 0.85 * (r @ share + dangling / n)
        if np.abs(r_new - r).sum() < 1e-15:
            r = r_new
            break
        r = r_new
    got = {x.station_id: x.pagerank for x in analytics.station_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]


def _modularity(edges, labels):
    total = 2 * sum(w for *_, w in edges)
    degree, inside = defaultdict(int), defaultdict(int)
    for a, b, w in edges:
        degree[labels[a]] += w
        degree[labels[b]] += w
        inside[labels[a]] += 2 * w * (labels[a] == labels[b])
    return sum(inside[c] / total - (degree[c] / total) ** 2 for c in degree)


def test_communities_of_two_clusters(spark):
    # Two dense triangles joined by one light edge, plus a lone pair: made-up stations.
    edges = [
        ("a", "b", 5), ("b", "c", 5), ("a", "c", 5),
        ("x", "y", 4), ("y", "z", 4), ("x", "z", 4),
        ("c", "x", 1),
        ("p", "q", 2),
    ]
    df = spark.createDataFrame(edges, "a string, b string, weight long")
    got = {r.v: r.label for r in graph.communities(df).collect()}
    assert got == dict(zip("abcxyzpq", "aaaxxxpp"))
    assert graph.communities(df.limit(0)).count() == 0


def test_stations_fall_into_several_communities(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    counts = defaultdict(int)
    for s, d in _hop_pairs(folder):
        if s != d:
            counts[tuple(sorted((s, d)))] += 1
    rows = analytics.movement_communities(spark, folder).collect()
    labels = {r.station_id: r.community for r in rows}
    sizes = Counter(labels.values())
    assert set(labels) == {v for pair in counts for v in pair}
    assert len(sizes) > 2 and all(r.n_stations == sizes[r.community] for r in rows)
    assert _modularity([(a, b, n) for (a, b), n in counts.items()], labels) > 0.25


def test_components_of_a_long_path(spark):
    df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.label for r in graph.connected_components(df).collect()} == {0}
