"""Near-duplicate groups by b-bit MinHash, confirmed on the full shingle sets.

Each distinct set of word shingles gets a signature of minima.  Bands of
minima name candidates; of every minimum a few low bits are kept in a packed
sketch, whose equal fields, corrected for chance collisions, estimate the
similarity of a candidate pair; what passes is confirmed on the full sets.

A bucket of equal bands is never expanded into all of its pairs.  First each
member meets members picked at random, a different one in each band, a few of
them at most, which links nearly all of a large group.  A document that shares
a bucket with a large component but is still apart from it then visits that
component: tasks compare bounded parts of both.  Members of small components
are compared by pairs.  Where a bucket has many of them, as for unlike pages of
one template, an index of each set's rarest shingles names the pairs: similar
sets always share one of those.  Only members whose rarest shingles are common
ones are compared in parts, so no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.exact_dedup import digest_groups
from cellscope.operators.graph import connected_components
from cellscope.sources.workspace import checkpointed

BANDS, ROWS = 32, 4
#: Members of its buckets that a document is compared with at first; what stays apart is compared in full later.
LINKS = 3
HASHES = BANDS * ROWS
#: Low bits kept of each minimum, so sixteen fields to a 64-bit word of the sketch.
BITS = 4
#: A pair's estimate may lie so far below the threshold; about five standard deviations.
MARGIN = 0.18
#: Components, and what is apart in a bucket, are compared in parts if they have more members than this, else by pairs.
LARGE = 16
#: Members and visitors that one task compares.
CELL = 1000
#: Ids are sent to every task up to this number (some tens of MB); more are joined by a shuffle of the texts.
BROADCAST_IDS = 2_000_000
#: Texts that a Python worker gets at a time.
BATCH_TEXTS = 1000
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_digest string, bands array<long>, sketch array<long>"

_random = np.random.default_rng(20120820)
_FACTORS = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, HASHES, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words`` words, A-Z lower-cased; one for a shorter text."""
    found = [xxhash.xxh3_64_intdigest(w) for w in (text or "").encode().lower().split()]
    if not found:
        return np.zeros(0, np.uint64)
    width = min(words, len(found))
    hashes = np.array(found, np.uint64)
    n = len(hashes) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed += hashes[k : k + n] * _PLACES[k]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _PLACES[-1])


def minima(shingles: np.ndarray, step: int = 4096) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    low = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), step):
        low = np.minimum(low, (_FACTORS[:, None] * shingles[None, at : at + step] + _SHIFTS[:, None]).min(axis=1))
    return low


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_digest, bands, sketch`` of each whole text."""
    band_place = _PLACES[:ROWS][None, :]
    fields = np.uint64(BITS) * np.arange(64 // BITS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                low = minima(shingles)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest())
                keys = (low.reshape(BANDS, ROWS) * band_place).sum(axis=1, dtype=np.uint64)
                bands.append((keys ^ (keys >> np.uint64(31))) * _PLACES[8 : 8 + BANDS])
                bits = (low ^ (low >> np.uint64(32))) & np.uint64((1 << BITS) - 1)
                sketches.append((bits.reshape(-1, len(fields)) << fields).sum(axis=1, dtype=np.uint64))
            lists = [pa.array([x.view(np.int64) for x in column], pa.list_(pa.int64())) for column in (bands, sketches)]
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), *lists]
            yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in SIGNATURE_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SIGNATURE_SCHEMA)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two sets from the equal fields of their sketches, less the chance collisions."""
    low = F.lit(int("1" * (64 // BITS), 1 << BITS)).cast("long")  # the lowest bit of each field
    different = F.lit(0)
    for i in range(HASHES * BITS // 64):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        different += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(low))
    chance = 1 / (1 << BITS)
    return ((1 - different / HASHES) - chance) / (1 - chance)


def _alike_in_size(a: str, b: str, percent: int) -> Column:
    """Sets whose sizes differ too much can't reach the similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``_id, _set``: the shingles of the documents in ``ids``, one row for each id."""

    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, words).view(np.int64))

    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string"))
    wanted = checkpointed(ids.toDF("_id").distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return texts.join(wanted, "_id", "left_semi").dropDuplicates(["_id"]).select("_id", full_set("text").alias("_set"))


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of document ids whose full shingle sets are similar enough."""
    sets = checkpointed(full_sets(docs, pairs.select("a").union(pairs.select("b")), words), BATCH_TEXTS)
    both = pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(common * 100 >= (F.size("_a") + F.size("_b") - common) * percent).select("a", "b")


def rarest_shingles(docs: DataFrame, ids: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, shingle``: as many of each set's rarest shingles as it takes for similar sets to share one.

    Similar sets have at least ``percent`` of the larger one in common.  If a
    set leaves out one shingle less than that, in an order that is the same
    for all, the rests of two similar sets meet.  Shingles of one set alone are left out.
    """
    sets = checkpointed(full_sets(docs, ids, words), BATCH_TEXTS)
    places = sets.select("_id", F.size("_set").alias("_n"), F.explode("_set").alias("shingle"))
    shared = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("_often")).where("_often > 1")
    # Shingles of one set come first in the order; their number is what the shared ones leave.
    common = places.join(shared, "shingle").groupBy("_id", "_n").agg(F.array_sort(F.collect_list(F.struct("_often", "shingle"))).alias("_shared"))
    length = F.col("_n") - F.ceil(F.col("_n") * percent / 100) + 1 - (F.col("_n") - F.size("_shared"))
    rarest = F.slice("_shared", F.lit(1), F.greatest(length, F.lit(0)).cast("int"))
    return common.select(F.col("_id").alias("id"), F.explode(rarest["shingle"]).alias("shingle"))


def compared(members: DataFrame, visitors: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join visitors to similar members of the same group; both have ``label, id``.

    Members and visitors of a group are dealt into parts of bounded size, and
    each pair of parts is compared in a task of its own by an index from
    shingles to members.  A task leaves out links between what it has already
    joined, so it returns fewer links than it has documents.
    """
    sides = []
    for rows, name in ((members, "_m"), (visitors, "_v")):
        counts = rows.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / CELL).alias(name))
        sides.append((rows, counts))
    parts = sides[0][1].join(sides[1][1], "label")

    def dealt(rows: DataFrame, own: str, other: str, visitor: bool) -> DataFrame:
        placed = rows.join(parts, "label").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).select(
            "label", "_m", "_v", "id", F.lit(visitor).alias("visitor")
        )

    cells = dealt(members, "_m", "_v", False).unionByName(dealt(visitors, "_v", "_m", True))
    sets = full_sets(docs, cells.select("id"), words).withColumnRenamed("_id", "id")

    def compare(cell: pa.Table) -> pa.Table:
        visitor = cell["visitor"].to_numpy()
        ids, sets = cell["id"].to_numpy(), [np.asarray(x.values) for x in cell["_set"]]
        inside = np.flatnonzero(~visitor)
        sizes = np.array([len(sets[i]) for i in inside])
        shingles = np.concatenate([sets[i] for i in inside]) if len(inside) else np.zeros(0, np.int64)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], np.repeat(np.arange(len(inside)), sizes)[order]
        links, root = [], {}

        def find(x: int) -> int:
            while x in root:
                x = root[x]
            return x

        for v in np.flatnonzero(visitor) if len(inside) else ():
            first, end = np.searchsorted(shingles, sets[v], "left"), np.searchsorted(shingles, sets[v], "right")
            runs = end - first
            places = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            common = np.bincount(owner[places], minlength=len(inside))
            similar = np.flatnonzero(100 * common >= percent * (len(sets[v]) + sizes - common))
            for other in ids[inside[similar]].tolist():
                low, high = sorted((find(int(ids[v])), find(other)))
                if low != high:
                    root[high] = low
                    links.append(sorted((int(ids[v]), other)))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return cells.join(sets, "id").groupBy("label", "_m", "_v").applyInArrow(compare, "a long, b long")


def with_members(labels: DataFrame) -> DataFrame:
    """``id, label`` with the number of members of each label; a label with very many doesn't meet them in one task."""
    counts = checkpointed(labels.groupBy("label").agg(F.count(F.lit(1)).alias("members")))
    many = F.broadcast(counts.where(F.col("members") > CELL))  # one row for each thousand documents at most
    return labels.join(many, "label").unionByName(labels.join(many, "label", "left_anti").join(counts, "label"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word
    shingles share at least ``percent`` of their union.  ``component_id`` is
    the smallest id that links lead to, and that document is kept.  A text
    with fewer words is one shingle; a null or blank text has none and is
    linked with nothing.  Ids should be unique; of rows that repeat an id one
    text stands for all in confirming links.  Other columns are ignored.
    """
    signed = checkpointed(signatures(docs, words), BATCH_TEXTS)
    groups = digest_groups(signed.where("n_shingles > 0"), "doc_id", F.col("set_digest")).select("id", "keep_id").distinct()
    groups = checkpointed(groups)
    firsts = signed.join(groups.where("id = keep_id").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    distinct = checkpointed(firsts.where("n_shingles > 0").dropDuplicates(["doc_id"]))

    members = distinct.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    # A random member stands for its bucket; each bucket draws anew.
    drawn = F.min(F.struct(F.xxhash64("id", "bucket"), F.col("id").alias("id")))["id"]
    buckets = members.groupBy("bucket").agg(drawn.alias("drawn"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = checkpointed(members.join(buckets.select("bucket", "drawn"), "bucket"))

    sketches = distinct.select(F.col("doc_id").alias("id"), "n_shingles", "sketch")
    least = percent / 100 - MARGIN
    near = (estimated_similarity("_sa", "_sb") >= least) & _alike_in_size("_na", "_nb", percent)

    close = (
        shared.where("id != drawn").select(F.col("id").alias("a"), F.col("drawn").alias("b")).distinct()
        .join(sketches.toDF("a", "_na", "_sa"), "a")
        .join(sketches.toDF("b", "_nb", "_sb"), "b")
        .where(near)
    )
    # A document needs few links, to members drawn in buckets that differ from document to document.
    met = F.slice(F.array_sort(F.collect_list(F.struct(F.xxhash64("a", "b"), "b"))), 1, LINKS)
    first_pairs = close.groupBy("a").agg(met.alias("_met")).select("a", F.explode("_met.b").alias("b"))
    first_links = checkpointed(confirmed(checkpointed(first_pairs), docs, words, percent))
    found = connected_components(first_links)

    # Buckets in which several components are left.
    sized = with_members(checkpointed(found.toDF("id", "label")))
    labelled = (
        shared.select("bucket", "id").join(sized, "id", "left")
        .select("bucket", "id", F.coalesce("label", "id").alias("label"), F.coalesce("members", F.lit(1)).alias("members"))
    )
    several = labelled.groupBy("bucket").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low < _high")
    apart = checkpointed(labelled.join(several.select("bucket"), "bucket", "left_semi"))

    large = apart.where(F.col("members") > LARGE).select("bucket", "label", "members").distinct().toDF("bucket", "_label", "_members")
    outside = F.struct("_members", "_label") > F.struct("members", "label")  # the smaller component visits the larger
    visits = checkpointed(apart.join(large, "bucket").where(outside).select("id", F.col("_label").alias("label")).distinct())
    visited = sized.join(visits.select("label").distinct(), "label", "left_semi").select("label", "id")
    visit_links = compared(visited, visits.select("label", "id"), docs, words, percent)

    small = apart.where(F.col("members") <= LARGE)
    crowded = small.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE).select("bucket")
    crowd = checkpointed(small.join(crowded, "bucket", "left_semi").select(F.col("bucket").alias("label"), "id"))
    rarest = checkpointed(rarest_shingles(docs, crowd.select("id"), words, percent))
    sharing = checkpointed(rarest.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    common = rarest.join(sharing.where(F.col("n") > LARGE), "shingle", "left_semi").select("id").distinct()
    still = checkpointed(crowd.join(common, "id", "left_semi"))
    crowd_links = compared(still, still, docs, words, percent)

    # A rare shingle is one more bucket of few members.
    named = rarest.join(sharing.where(F.col("n") <= LARGE), "shingle", "left_semi").select(F.col("shingle").alias("bucket"), "id")
    of_crowd = named.join(small.select("id", "label", "members").distinct(), "id").select(*small.columns)
    small = small.join(crowded, "bucket", "left_anti").unionByName(of_crowd).join(sketches, "id")
    one, two = (
        small.select(F.col("bucket").alias(f"_k{x}"), F.col("id").alias(x), F.col("label").alias(f"_l{x}"), F.col("n_shingles").alias(f"_n{x}"), F.col("sketch").alias(f"_s{x}"))
        for x in "ab"
    )
    joined = one.join(two, F.expr("_ka = _kb AND a < b AND _la != _lb") & near)
    pair_links = confirmed(checkpointed(joined.select("a", "b").distinct()), docs, words, percent)
    last_links = visit_links.unionByName(crowd_links).unionByName(pair_links)
    links = checkpointed(first_links.unionByName(last_links), BATCH_TEXTS)
    components = connected_components(links).toDF("keep_id", "label")

    labels = groups.join(components, "keep_id", "left").select(F.col("id").alias("doc_id"), F.coalesce("label", "keep_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    stay = near_duplicates(docs, words, percent).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_id"]), "left_semi")
