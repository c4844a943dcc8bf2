"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-level BPE never merges across the blank before a word, so the ids of a
text are the ids of its words in order.  A worker keeps the ids of the words
it has met and joins them; only new words reach the tokenizer.
"""

from __future__ import annotations

import gc
import os
import re
import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

#: Latin letters that every Unicode version treats alike; other words take the tokenizer's full path.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Punctuation without the apostrophe, which begins contractions.
SIGNS = r".,;:!?#$%&*|<>()/\"-"
#: Words a worker remembers before it starts afresh; about 200 MB.
MEMO_WORDS = 750_000
#: Bytes of ids handed on at a time.
SLICE_BYTES = 4_000_000
#: Seconds after its last task for which a worker keeps its encoders.
IDLE_SECONDS = 2

TOKENS_SCHEMA = "doc_id long, tokens binary"


#: Finds a blank before a control character, another blank or the first byte of any other white space.
_maybe_wide_gap = re.compile(rb" [\x00-\x20\x7f\xc2\xe1-\xe3]").search


class _Memo(dict):
    """Ids by word; a missing word is encoded and kept, and a full memo starts afresh."""

    def __init__(self, encode: Callable, most: int):
        self.encode, self.most = encode, most

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self.encode(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, equal to encoding each whole text.

    Strings of special tokens in a text count as ordinary text.
    """

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        self.memo_words = memo_words
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

        def ids(text: str) -> list[int]:
            return self.tokenizer.encode(text, add_special_tokens=False).ids

        # A tokenizer that drops white space can be cut at any of it; one that keeps
        # it attaches a single blank to the word behind.
        self.drops_space, self.lowers = ids(" a") == ids("a"), ids("A") == ids("a")
        self._blank = "" if self.drops_space else " "
        self._pieces = re.compile(f" ?[{LETTERS}]+| ?[{SIGNS}]+|\n(?=\\S)").findall
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        known = re.compile(f"[ \n{SIGNS}{LETTERS}]").match
        self._bytes = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(256) if known(chr(c))}
        self._tokenize = self.tokenizer.model.tokenize
        self._of_piece = _Memo(self._encode_piece, memo_words)
        self._of_word = _Memo(lambda word: self._encode_word(self._blank + word.decode()), memo_words)

    def _encode_piece(self, piece: str) -> bytes:
        text = (piece.lower() if self.lowers else piece).translate(self._bytes)
        return b"".join([t.id.to_bytes(4, "little") for t in self._tokenize(text)])

    def _encode_word(self, word: str) -> bytes:
        pieces = self._pieces(word)
        if sum(map(len, pieces)) < len(word):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join([self._of_piece[p] for p in pieces])

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, given in UTF-8."""
        if self.drops_space:
            return b"".join(map(self._of_word.__getitem__, text.split()))  # bytes split at ASCII white space only
        if _maybe_wide_gap(text):
            first, *rest = (x.encode() for x in re.split(r" (?=\S)", text.decode()))
        else:
            first, *rest = text.split(b" ")
        return self._encode_word(first.decode()) + b"".join(map(self._of_word.__getitem__, rest))


_encoders: dict[str, WordEncoder] = {}
_release: threading.Timer | None = None


def _forget() -> None:
    _encoders.clear()
    gc.collect()  # an encoder and its memos refer to each other


def release_when_idle() -> None:
    """Drop the worker's encoders soon, unless another task asks for one before.

    Spark hands its workers on to later steps, which would otherwise run
    beside all the words remembered here.
    """
    global _release
    if _release:
        _release.cancel()
    _release = threading.Timer(IDLE_SECONDS, _forget)
    _release.daemon = True
    _release.start()


def encoder(path: str, memo_words: int = MEMO_WORDS) -> WordEncoder:
    """The worker's own encoder of a tokenizer file, kept between tasks until another size is asked for."""
    if _release:
        _release.cancel()
    found = _encoders.get(path)
    if found is None or found.memo_words != memo_words:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        found = _encoders[path] = WordEncoder(path, memo_words)
    return found


def encoding(path: str, end_id: int, memo_words: int = MEMO_WORDS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The step of a task from batches of ids and texts to batches of ``doc_id, tokens``, a few MB each."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path, memo_words).encode
        try:
            for batch in batches:
                at, part, size = 0, [], 0
                for text in batch.column(1):
                    part.append(encode(text.as_py() or b"") + end)
                    size += len(part[-1])
                    if size >= SLICE_BYTES:
                        yield _rows(batch.column(0).slice(at, len(part)), part)
                        at, part, size = at + len(part), [], 0
                yield _rows(batch.column(0).slice(at), part)
        finally:
            release_when_idle()

    return run


def _rows(ids: pa.Array, tokens: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(tokens, pa.binary())], ["doc_id", "tokens"])


def texts_of(docs: DataFrame) -> DataFrame:
    """The two columns that :func:`encoding` reads."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))


def tokenized(docs: DataFrame, path: str, end_id: int, memo_words: int = MEMO_WORDS) -> DataFrame:
    """``doc_id, tokens``: each whole text's ids and ``end_id``, as little-endian unsigned 32-bit binary.

    One row per row of ``docs`` in the same order and partitions; a null text
    has the end id alone; other columns are ignored.  ``path`` is the file of
    a byte-level BPE tokenizer, readable on every executor.
    """
    return texts_of(docs).mapInArrow(encoding(path, end_id, memo_words), TOKENS_SCHEMA)
