"""Which tokens of two tokenizers cover the same text, and how often each pair does.

Both tokenizers cut a text's bytes into tokens.  A token of each that overlap
are linked; where both end a token, a group ends.  A pair's count is the number
of documents in which it is linked.

The first pass encodes every text once and lists the distinct pairs of its
tasks.  Pairs are dealt to parts by a hash.  Each part gets a minimal perfect
hash of its pairs, and the tasks' counts become dense vectors in the order of
that hash, which are summed up a tree, so a pair that every text has never
meets in one task more than once from each task.  The second pass aligns the
encoded texts again and looks up the counts of their links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.files import locate, new_folder
from cellscope.llm.perfect_hash import PerfectHash
from cellscope.llm.tokens import encoder
from cellscope.sources.workspace import checkpointed

#: Parts that pairs are dealt to, each with a hash of its own.
PARTS = 64
#: Vectors or key lists that are merged at a time.
FAN_IN = 32
#: Tokens aligned at a time; a longer text is aligned alone.
CHUNK = 300_000
#: Pairs whose counts a worker holds at a time (about 20 bytes each); with more, the second pass goes over the texts once for each share.
HELD_PAIRS = 16_000_000
#: Words a worker remembers for each tokenizer; with both, about 200 MB.
MEMO_WORDS = 200_000
#: A pair is one number: the first id, then 20 bits for the second; 24 more tell texts apart.
ID_BITS = np.uint64(20)

RESULT_SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class PieceEncoder:
    """Piece ids of texts as little-endian unsigned 32-bit bytes; None where the pieces don't spell the text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.spelled = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        # No piece goes on after a letter with a blank, so words can be encoded one by one.
        self.by_word = not any("▁" in self.model.id_to_piece(i).lstrip("▁") for i in ids)
        self.memo: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> bytes | None:
        ids = self.model.encode(text)
        if b"".join([self.spelled[i] for i in ids]) != b" " + text.encode():
            return None
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes | None:
        if not self.by_word or "  " in text or text[:1] == " " or text[-1:] == " ":
            return self._whole(text)
        parts, memo = [], self.memo
        for word in text.split(" "):
            if word in memo:
                ids = memo[word]
            else:
                if len(memo) >= MEMO_WORDS:
                    memo.clear()
                ids = memo[word] = self._whole(word)
            if ids is None:
                return None
            parts.append(ids)
        return b"".join(parts)


_kept: dict = {}


def _once(kind: str, key: object, make):
    """A worker's own copy of something large, kept between tasks until another of its kind is needed."""
    if _kept.get(kind, (None,))[0] != key:
        _kept.pop(kind, None)
        _kept[kind] = (key, make())
    return _kept[kind][1]


def _byte_lengths(path: str) -> np.ndarray:
    """Bytes of each id of a byte-level tokenizer, whose vocabulary has one character for each byte."""
    tokenizer = encoder(path, MEMO_WORDS).tokenizer
    if tokenizer.normalizer is not None:
        raise ValueError("the first tokenizer must keep every byte of a text")
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [len(x) for x in vocabulary]
    return lengths


def encoded(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``doc_id, a, b``: both tokenizers' ids of each whole text, each as if a blank came before it.

    Null where the text is null or empty, or where tokens don't spell it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = encoder(byte_tokenizer, MEMO_WORDS)
        second = _once("pieces", piece_model, lambda: PieceEncoder(piece_model))
        for batch in batches:
            at, a, b, size = 0, [], [], 0
            for text in batch.column(1):
                text = text.as_py()
                b.append(second.encode(text) if text else None)
                a.append(None if b[-1] is None else first.encode(b" " + text.encode()))
                size += len(text or "")
                if size > 4 * CHUNK:
                    yield _columns(batch.column(0).slice(at, len(a)), a, b)
                    at, a, b, size = at + len(a), [], [], 0
            yield _columns(batch.column(0).slice(at), a, b)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, a binary, b binary")


def _columns(ids: pa.Array, a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["doc_id", "a", "b"])


class Aligned:
    """The links of a run of texts: ``code`` of each link's pair, and where each text's tokens and links end."""

    def __init__(self, a: list[bytes], b: list[bytes], a_bytes: np.ndarray, b_bytes: np.ndarray):
        self.a, self.b = np.frombuffer(b"".join(a), "<u4"), np.frombuffer(b"".join(b), "<u4")
        self.a_ends, self.b_ends = np.cumsum([len(x) // 4 for x in a], dtype=np.int64), np.cumsum([len(x) // 4 for x in b], dtype=np.int64)
        a_at, b_at = np.cumsum(a_bytes[self.a]), np.cumsum(b_bytes[self.b])
        size = int(a_at[-1]) if len(a_at) else 0
        if size != (int(b_at[-1]) if len(b_at) else 0):
            raise ValueError("the tokens of the two tokenizers don't spell the same texts")
        ends = np.zeros((2, size), bool)
        ends[0, a_at - 1] = ends[1, b_at - 1] = True
        # A link ends wherever a token of either kind does.
        at = np.flatnonzero(ends[0] | ends[1])
        self.ends_a, self.ends_b = ends[0, at], ends[1, at]
        self.link_a, self.link_b = np.cumsum(self.ends_a) - self.ends_a, np.cumsum(self.ends_b) - self.ends_b
        self.code = (self.a[self.link_a].astype(np.uint64) << ID_BITS) | self.b[self.link_b]
        self.link_ends = np.searchsorted(at, a_at[self.a_ends - 1]) if len(a) else np.zeros(0, np.int64)

    def per_text(self, of_links: np.ndarray) -> np.ndarray:
        """Sums over the links of each text."""
        total = np.concatenate([[0], np.cumsum(of_links, dtype=np.int64)])
        return np.diff(total[np.concatenate([[0], self.link_ends])])

    def group_digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``."""
        both = self.ends_a & self.ends_b
        group = np.cumsum(both) - both
        group_a, group_b = group[self.ends_a], group[self.ends_b]
        n = int(both.sum())
        n_a, n_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
        place_a = np.arange(len(self.a)) + (np.cumsum(n_b) - n_b)[group_a]
        place_b = np.arange(len(self.b)) + np.cumsum(n_a)[group_b]
        width = len(str(int(max(self.a.max(initial=0), self.b.max(initial=0)))))
        digits = _once("digits", width, lambda: np.array([str(i).encode() for i in range(10**width)], f"S{width}").view(np.uint8).reshape(-1, width))
        cells = np.zeros((len(self.a) + len(self.b), width + 1), np.uint8)
        for ids, place, own, last in ((self.a, place_a, group_a, b"|"), (self.b, place_b, group_b, b";")):
            cells[place, :width] = digits[ids]
            closes = np.append(own[1:] != own[:-1], True)[: len(own)]
            cells[place, width] = np.where(closes, last[0], b","[0])
        sizes = np.cumsum(np.count_nonzero(cells, axis=1))
        flat = cells.reshape(-1)
        text = memoryview(flat[flat != 0].tobytes())
        ends = sizes[self.a_ends + self.b_ends - 1].tolist()
        return [hashlib.sha256(text[start : end - 1]).hexdigest() for start, end in zip([0, *ends], ends)]


def _runs(batch: pa.RecordBatch) -> Iterator[slice]:
    """Slices of a batch with about as many tokens as are aligned at a time."""
    start, size = 0, 0
    for i, a in enumerate(batch.column("a")):
        size += len(a.as_buffer() or b"") // 4 if a.is_valid else 0
        if size > CHUNK:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield slice(start, batch.num_rows)


def _part_of(code: np.ndarray) -> np.ndarray:
    return ((code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)).astype(np.int64) % PARTS


def _summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with the sums of their counts."""
    code, count = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(code, kind="stable")
    code, count = code[order], count[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
    return code[first], np.add.reduceat(count, first) if len(first) else count


def task_counts(tokens: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``part, node, codes, counts``: in how many of a task's texts each pair is linked; a node stands for a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, b_bytes = _lengths(a_path, b_path)
        codes, counts, node = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            node = batch.column("node")[0].as_py() if batch.num_rows else node
            for rows in _runs(batch):
                a, b = ([x for x in batch.column(c).slice(rows.start, rows.stop - rows.start).to_pylist() if x] for c in "ab")
                links = Aligned(a, b, a_bytes, b_bytes)
                text = np.repeat(np.arange(len(a), dtype=np.uint64), np.diff(links.link_ends, prepend=0))
                once = np.unique((text << (ID_BITS + ID_BITS)) | links.code)
                codes.append(once & ((np.uint64(1) << (ID_BITS + ID_BITS)) - np.uint64(1)))
                counts.append(np.ones(len(once), np.int64))
                if len(codes) > 8:
                    merged = _summed(codes, counts)
                    codes, counts = [merged[0]], [merged[1]]
        code, count = _summed(codes, counts)
        part = _part_of(code)
        for p in range(PARTS):
            mine = part == p
            if mine.any():
                row = {"part": p, "node": node, "codes": code[mine].tobytes(), "counts": count[mine].tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    return tokens.withColumn("node", F.spark_partition_id()).mapInArrow(run, "part long, node long, codes binary, counts binary")


def _lengths(a_path: str, b_path: str) -> tuple[np.ndarray, np.ndarray]:
    pieces = _once("pieces", b_path, lambda: PieceEncoder(b_path))
    a_bytes = _once("lengths", a_path, lambda: _byte_lengths(a_path))
    return a_bytes, np.array([len(x) for x in pieces.spelled], np.int64)


def pair_counts(found: DataFrame) -> DataFrame:
    """``part, keys, counts``: the pairs of each part in the order of their perfect hash, and their corpus-wide counts."""
    nodes = (found.agg(F.max("node")).first()[0] or 0) + 1

    def union(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in table["codes"].to_pylist()]))
        return pa.table({"part": table["part"][:1], "node": pa.array([table["node"][0].as_py() // FAN_IN], pa.int64()), "codes": [keys.tobytes()]})

    def order(table: pa.Table) -> pa.Table:
        keys = PerfectHash(np.frombuffer(table["codes"][0].as_py(), np.uint64)).keys
        return pa.table({"part": table["part"], "keys": [keys.tobytes()]})

    def vector(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(table["keys"][0].as_py(), np.uint64)
        index, total = PerfectHash(keys), np.zeros(len(keys), np.int64)
        for codes, counts in zip(table["codes"].to_pylist(), table["counts"].to_pylist()):
            total[index.index(np.frombuffer(codes, np.uint64))] += np.frombuffer(counts, np.int64)
        return pa.table({"part": table["part"][:1], "node": pa.array([table["node"][0].as_py() // FAN_IN], pa.int64()), "counts": [total.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "node": pa.array([table["node"][0].as_py() // FAN_IN], pa.int64()), "counts": [total.tobytes()]})

    above = F.floor(F.col("node") / FAN_IN)
    keys, width = found.select("part", "node", "codes"), 1
    while width < nodes or width == 1:
        keys, width = keys.groupBy("part", above).applyInArrow(union, "part long, node long, codes binary"), width * FAN_IN
    hashes = checkpointed(keys.groupBy("part").applyInArrow(order, "part long, keys binary"))
    sums = found.join(hashes, "part").groupBy("part", above).applyInArrow(vector, "part long, node long, counts binary")
    width = FAN_IN
    while width < nodes:
        sums, width = sums.groupBy("part", above).applyInArrow(add, "part long, node long, counts binary"), width * FAN_IN
    return hashes.join(sums.select("part", "counts"), "part")


class _Counts:
    """The counts of some parts' pairs, read from the shared folder."""

    def __init__(self, folder: str, parts: list[int]):
        store, path = locate(folder)
        rows = ds.dataset(path, filesystem=store, format="parquet").to_table(filter=ds.field("part").isin(parts)).to_pylist()
        self.parts = {r["part"]: (PerfectHash(np.frombuffer(r["keys"], np.uint64)), np.frombuffer(r["counts"], np.int64)) for r in rows}

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Count of each code; 0 for those of other parts."""
        part, found = _part_of(codes), np.zeros(len(codes), np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(PARTS + 1))
        for p, (index, counts) in self.parts.items():
            mine = order[cuts[p] : cuts[p + 1]]
            place = index.index(codes[mine])
            found[mine] = np.where(place >= 0, counts[place], 0)
        return found


def aligned(docs: DataFrame, byte_tokenizer: str, piece_model: str, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row of ``docs``.

    ``n_a`` and ``n_b`` count tokens; ``n_best`` counts links whose pair has the
    highest count of all pairs with the same first token; ``count_sum`` adds up
    the counts of all links.  A text without tokens (null, empty, or changed by
    a tokenizer) has zeros and an empty digest.  Repeated rows count as
    documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    texts, folder = new_folder(spark, "encoded"), new_folder(spark, "pairs")
    # Long binary values: small row groups and no dictionary keep the writers' memory low.
    written = encoded(docs, byte_tokenizer, piece_model).write.option("parquet.block.size", 16 << 20).option("parquet.enable.dictionary", "false")
    written.parquet(texts)
    tokens = spark.read.schema("doc_id long, a binary, b binary").parquet(texts)
    pair_counts(checkpointed(task_counts(tokens, byte_tokenizer, piece_model))).write.parquet(folder)
    table = spark.read.schema("part long, keys binary, counts binary").parquet(folder)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, counts = np.frombuffer(row["keys"], np.uint64) >> ID_BITS, np.frombuffer(row["counts"], np.int64)
                best = np.zeros(int(a.max()) + 1, np.int64)
                np.maximum.at(best, a.astype(np.int64), counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(best)), pa.array(best[best > 0])], ["a", "best"])

    # At most one row for each token of the first vocabulary.
    rows = table.mapInArrow(highest, "a long, best long").groupBy("a").agg(F.max("best")).collect()
    best = np.zeros(max([r[0] for r in rows], default=0) + 1, np.int64)
    best[[r[0] for r in rows]] = [r[1] for r in rows]
    pairs = table.agg(F.sum(F.octet_length("keys") / 8)).first()[0] or 0
    shares = min(PARTS, int(pairs // held_pairs) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, b_bytes = _lengths(byte_tokenizer, piece_model)
        for batch in batches:
            for rows in _runs(batch):
                part = batch.slice(rows.start, rows.stop - rows.start)
                share = part.column("share")[0].as_py()
                counts = _once("counts", (folder, share, shares), lambda: _Counts(folder, list(range(share, PARTS, shares))))
                a, b = part.column("a").to_pylist(), part.column("b").to_pylist()
                full = np.array([bool(x) for x in a])
                links = Aligned([x for x in a if x], [x for x in b if x], a_bytes, b_bytes)
                codes, inverse = np.unique(links.code, return_inverse=True)
                count = counts.of(codes)
                is_best = (count > 0) & (count == best[(codes >> ID_BITS).astype(np.int64)])
                columns = [np.diff(links.a_ends, prepend=0), np.diff(links.b_ends, prepend=0), links.per_text(links.ends_a & links.ends_b),
                           np.diff(links.link_ends, prepend=0), links.per_text(is_best[inverse]), links.per_text(count[inverse])]
                digests = np.full(len(a), "", object)
                if full.any() and share == 0:
                    digests[full] = links.group_digests()
                spread = []
                for values in columns:
                    spread.append(np.zeros(len(a), np.int64))
                    spread[-1][full] = values
                arrays = [part.column("row"), part.column("doc_id"), *map(pa.array, spread), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in RESULT_SCHEMA.split(", ")])

    numbered = tokens.withColumn("row", F.monotonically_increasing_id())
    if shares == 1:
        return numbered.withColumn("share", F.lit(0)).mapInArrow(run, RESULT_SCHEMA).drop("row")
    # A batch holds rows of one share only, since each share is a scan of its own.
    numbered = checkpointed(numbered)
    found = None
    for share in range(shares):
        one = numbered.withColumn("share", F.lit(share)).mapInArrow(run, RESULT_SCHEMA)
        found = one if found is None else found.unionByName(one)
    same = [F.max(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")]
    return found.groupBy("row", "doc_id").agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.max("groups_sha256").alias("groups_sha256")).drop("row")
