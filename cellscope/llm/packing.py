"""Packing of tokenized examples into training sequences, as vector bin packing.

A sequence has room for so many tokens, segments and loss-bearing tokens, all
at once.  The next piece is the waiting example whose needs point most in the
direction of the room left (the largest dot product of the two, each as a
share of the limits).  An example that doesn't fit whole is cut to fill the
sequence, if cutting is allowed.  One that has seen many later examples come
goes next whatever its direction, so sequences keep to the order of examples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.tokens import MEMO_WORDS, encoding, texts_of

PIECES_SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
#: Examples that wait at a time in a task; with their ids, a few tens of MB.
POOL = 512
POOL_TOKENS = 4_000_000
#: Later examples that may arrive before a waiting one must go.
MOST_LATER = 4 * POOL


class _Packer:
    """Fills one sequence after another from a pool of waiting examples."""

    def __init__(self, limits: tuple[int, int, int], cut: bool, first_sequence: int):
        self.limits, self.cut = np.array(limits, dtype=float), cut
        self.sequence, self.offset = first_sequence, 0
        self.room = self.limits.copy()
        self.ids: list[int | None] = []
        self.tokens: list[bytes] = []
        self.starts: list[int] = []
        self.arrived, self.arrivals = [], 0  # how many examples had come with and before each
        self.needs = np.zeros((0, 3))  # tokens, segments, loss-bearing tokens that remain
        self.open: list[tuple] = []

    def add(self, rows: list[tuple[int | None, bytes, int]]) -> None:
        self.arrivals += len(rows)
        self.arrived += [self.arrivals] * len(rows)
        for doc_id, tokens, loss in rows:
            self.ids.append(doc_id)
            self.tokens.append(tokens)
            self.starts.append(0)
        sizes = [(len(t) // 4, 1, min(max(loss, 0), len(t) // 4)) for _, t, loss in rows]
        self.needs = np.vstack([self.needs, np.array(sizes, dtype=float).reshape(-1, 3)])

    def _close(self) -> Iterator[tuple]:
        yield from self.open
        self.open, self.offset, self.room = [], 0, self.limits.copy()
        self.sequence += 1

    def _place(self, i: int, length: int) -> None:
        start, total = self.starts[i], len(self.tokens[i]) // 4
        piece = self.tokens[i][4 * start : 4 * (start + length)]
        self.open.append((self.ids[i], start, length, piece, total, self.sequence, self.offset))
        # The loss-bearing tokens of an example are its last ones.
        loss = self.needs[i, 2] - min(self.needs[i, 2], total - start - length)
        self.room -= (length, 1, loss)
        self.needs[i] -= (length, 0, loss)
        self.starts[i], self.offset = start + length, self.offset + length

    def _longest_cut(self, i: int) -> int:
        """Tokens of example ``i`` that fit: its tokens without loss, then what the loss limit allows."""
        free = self.needs[i, 0] - self.needs[i, 2]
        return int(min(self.room[0], self.needs[i, 0], free + self.room[2]))

    def drain(self, keep: int, keep_tokens: int = 0) -> Iterator[tuple]:
        """Pieces of closed sequences, until no more than ``keep`` examples and ``keep_tokens`` tokens wait."""
        while np.count_nonzero(self.needs[:, 0]) > keep or self.needs[:, 0].sum() > keep_tokens:
            waiting = np.flatnonzero(self.needs[:, 0])
            if not len(waiting):
                break
            if self.arrivals - self.arrived[waiting[0]] >= MOST_LATER:
                waiting = waiting[:1]
            needs = self.needs[waiting]
            fits = (needs <= self.room).all(axis=1)
            score = (needs / self.limits) @ (self.room / self.limits)
            if self.room[1] >= 1 and fits.any():
                best = int(waiting[np.argmax(np.where(fits, score, -1))])
                self._place(best, int(self.needs[best, 0]))
            else:
                best = int(waiting[np.argmax(score)])
                size = self._longest_cut(best) if self.room[1] >= 1 else 0
                if size > 0 and (self.cut or not self.open):  # what no sequence holds whole is always cut
                    self._place(best, size)
                else:
                    yield from self._close()
                    continue
            if self.room[0] < 1 or self.room[1] < 1:
                yield from self._close()
        live = self.needs[:, 0] > 0
        if live.sum() < len(live):
            for name in ("ids", "tokens", "starts", "arrived"):
                setattr(self, name, [x for x, y in zip(getattr(self, name), live) if y])
            self.needs = self.needs[live]

    def finish(self) -> Iterator[tuple]:
        yield from self.drain(0)
        if self.open and self.cut:
            yield from self._in_powers()
        elif self.open:
            yield from self._close()

    def _in_powers(self) -> Iterator[tuple]:
        """The last, part-filled sequence dealt out to sequences whose lengths are powers of two, which need no padding."""
        pieces, left = self.open, self.offset
        room, offset = 1 << (left.bit_length() - 1), 0
        for doc_id, start, length, tokens, total, _, _ in pieces:
            while length:
                size = min(length, room - offset)
                yield doc_id, start, size, tokens[: 4 * size], total, self.sequence, offset
                start, length, tokens, offset, left = start + size, length - size, tokens[4 * size :], offset + size, left - size
                if offset == room:
                    self.sequence += 1
                    room, offset = 1 << max(left.bit_length() - 1, 0), 0
        self.open = []


def _packing(limits: tuple[int, int, int], cut: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The step of a task from batches of id, tokens and number of loss-bearing tokens to batches of pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, cut, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, batch.num_rows, POOL):
                part = batch.slice(at, POOL)
                packer.add(list(zip(*(c.to_pylist() for c in part.columns))))
                yield from _batches(packer.drain(POOL, POOL_TOKENS))
        yield from _batches(packer.finish())

    return run


def pack(
    examples: DataFrame, max_tokens: int = 4096, max_segments: int = 1024, max_loss_tokens: int = 4096, cut: bool = True
) -> DataFrame:
    """Place every token of ``examples`` (``doc_id, tokens, loss_tokens``) into sequences within all three limits.

    ``tokens`` are little-endian unsigned 32-bit ids; the last ``loss_tokens``
    of an example bear loss (null: all).  Returns one row per piece: its
    document, ``start`` in it, ``length``, ``tokens``, the document's
    ``doc_tokens``, its ``sequence_id`` and its ``offset`` there, gapless from 0.

    Each task packs the rows of its own partition with a bounded pool, so
    sequences never span tasks and nothing is shuffled.  Sequences are numbered
    by partition, so sorted examples give sequences in about the same order.  With ``cut``, all
    sequences are full but for a few per task, whose lengths are powers of
    two.  Without it, only an example too long for an empty sequence is cut.
    Examples without tokens have no piece; repeated rows are packed each.
    """
    size = F.octet_length("tokens") / 4
    rows = examples.select(
        F.col("doc_id").cast("long"),
        F.coalesce("tokens", F.lit(b"")).alias("tokens"),
        F.coalesce(F.col("loss_tokens").cast("long"), size.cast("long"), F.lit(0)).alias("loss_tokens"),
    )
    return rows.mapInArrow(_packing((max_tokens, max_segments, max_loss_tokens), cut), PIECES_SCHEMA)


def pack_texts(
    docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 4096, max_segments: int = 1024, memo_words: int = MEMO_WORDS
) -> DataFrame:
    """Pieces as of :func:`pack` of whole texts, each followed by ``end_id``, all of whose tokens bear loss.

    A text is encoded and packed in the same task, so its ids don't travel in
    between.  A null text holds the end id alone.  A worker remembers the ids
    of ``memo_words`` words; fewer take less memory and more time.
    """
    encode, place = encoding(tokenizer, end_id, memo_words), _packing((max_tokens, max_segments, max_tokens), cut=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return place(b.append_column("loss_tokens", pc.divide(pc.binary_length(b.column(1)), 4)) for b in encode(batches))

    return texts_of(docs).mapInArrow(run, PIECES_SCHEMA)


def _batches(pieces: Iterator[tuple], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
    kinds = [pa.binary() if n == "tokens" else pa.int64() for n in names]
    part = []
    for piece in pieces:
        part.append(piece)
        if len(part) == rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)
