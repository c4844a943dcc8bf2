"""Exact and near de-duplication against plain Python over all rows."""

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellscope.llm import exact_dedup, near_dedup
from cellscope.sources.workspace import BATCH_ROWS, checkpointed

ODD = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "one"), (6, "a b c"), (7, "a b c d e"), (8, "long " * 30_000)]


@pytest.mark.parametrize("largest", [True, False])
def test_exact_groups(spark, documents, clashing, largest):
    rows = ODD + [(100 + i, f"text {i % 7}") for i in range(200)] + [(1000 + i, "copied everywhere") for i in range(300)]
    got = exact_dedup.digest_groups(clashing(documents(rows)), "doc_id", F.col("text"), largest).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    want = {i: ((max if largest else min)(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
    assert {r.id: (r.keep_id, r.group_size, r.digest) for r in got} == want
    assert len(got) == len(rows)


def test_exact_copies_leave_one_row(spark, documents, clashing):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, None), (None, "b"), (None, "c"), (4, "c")]
    docs = clashing(documents(rows))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, "a"), (3, None), (None, "b"), (4, "c")], key=str)
    assert exact_dedup.drop_copies(documents([])).count() == 0


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def components(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("cell", [near_dedup.CELL, 10])
def test_near_groups(spark, documents, clashing, prose, monkeypatch, cell):
    monkeypatch.setattr(near_dedup, "CELL", cell)
    check_near_groups(documents, clashing, prose)


def check_near_groups(documents, clashing, prose):
    """Copies with one to nine changed words straddle the threshold, so links lead from one to the next."""
    import random

    rng = random.Random(3)
    base, other = prose(150, 1), prose(150, 2)
    rows = ODD + [(100 + i, edited(base, rng.randint(1, 9), rng)) for i in range(120)]
    rows += [(300 + i, edited(other, 2, rng)) for i in range(10)]
    # A passage that unlike documents share is no link.
    rows += [(400 + i, prose(100, 50 + i) + " " + prose(60, 9)) for i in range(40)]
    rows += [(500 + i, prose(80, 200 + i)) for i in range(40)] + [(600, prose(80, 200).upper()), (601, base), (602, base)]
    got = near_dedup.near_duplicates(clashing(documents(rows)), words=4).collect()
    want = components(rows, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("large", [near_dedup.LARGE, 4])
def test_unlike_pages_of_one_template(spark, documents, prose, monkeypatch, large):
    """Made-up pages that share buckets but are mostly too different for a link; some have few words of their own."""
    monkeypatch.setattr(near_dedup, "LARGE", large)
    rows = [(i, prose(170, 1) + " " + prose(8 if i % 12 == 0 else 35 + i % 9, 100 + i)) for i in range(70)]
    want = components(rows, 4, 80)
    assert 20 < len({c for _, c in want.values()}) < 70
    got = near_dedup.near_duplicates(documents(rows), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_similar_sets_share_a_rare_shingle(spark, documents, prose):
    rows = [(i, prose(100, 1) + " " + prose(i % 30, 100 + i)) for i in range(40)] + [(50, "alone"), (51, None)]
    docs = documents(rows)
    found = defaultdict(set)
    for r in near_dedup.rarest_shingles(docs, docs.select("doc_id"), 4, 80).collect():
        found[r.id].add(r.shingle)
    sets, linked = {i: shingles(t, 4) for i, t in rows}, 0
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * max(1, len(sets[a] | sets[b])):
            linked += 1
            assert found[a] & found[b]
    assert linked > 50
    assert sum(map(len, found.values())) < 0.3 * sum(map(len, sets.values()))


def test_large_group_needs_few_links(spark, documents, prose, monkeypatch):
    import random

    rng, seen, find = random.Random(4), [], near_dedup.connected_components
    monkeypatch.setattr(near_dedup, "connected_components", lambda links: seen.append(links.count()) or find(links))
    base = prose(300, 1)
    rows = [(i, edited(base, 2, rng)) for i in range(600)]
    got = near_dedup.near_duplicates(documents(rows), words=5).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 600
    assert max(seen) <= 3 * 600


def test_one_of_each_near_group_stays(spark, documents, clashing, prose):
    rows = [(5, prose(200, 1)), (6, prose(200, 1) + " more"), (7, prose(200, 2)), (8, None), (9, None)]
    docs = clashing(documents(rows))
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 7, 8, 9]
    assert near_dedup.drop_near_duplicates(documents([])).count() == 0


def test_estimate_follows_similarity(spark, documents, prose):
    text = prose(2000, 1)
    words = text.split()
    rows = [(0, text)] + [(k, " ".join(words[: 200 * k])) for k in range(5, 10)]
    signed = near_dedup.signatures(documents(rows), 4)
    first = signed.where("doc_id = 0").select(F.col("sketch").alias("_a"))
    got = signed.crossJoin(first).select("doc_id", near_dedup.estimated_similarity("sketch", "_a").alias("s")).collect()
    for r in got:
        assert abs(r.s - (r.doc_id / 10 or 1)) < 0.18


def test_steps_hand_few_rows_to_python_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": [batch.num_rows]})

    before = spark.conf.get(BATCH_ROWS)
    got = checkpointed(spark.range(0, 25, 1, 1).mapInArrow(sizes, "id long"), batch_rows=10).collect()
    assert sorted(r.id for r in got) == [5, 10, 10]
    assert spark.conf.get(BATCH_ROWS) == before
