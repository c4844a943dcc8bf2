"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character, and dynamic programming carries the best score and the number of
pieces on that path.  Pieces don't reach over the blank before a word, so
words are counted one by one and each worker remembers those it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a blank within pieces
#: An unknown character scores so far below the worst piece.
UNKNOWN_PENALTY = 10.0
MEMO_WORDS = 1_000_000
LONGEST_KEPT = 64


class UnigramCounter:
    """Counts pieces of the best segmentation; of equal scores the path whose last piece is longest wins."""

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_fallback: bool):
        pieces = dict(pieces)
        self.byte_fallback = byte_fallback
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, pieces), default=1)
        self.single = {p for p in pieces if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.has_pieces = bool(pieces)
        joined = BLANK not in pieces or any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces)
        self._parts = (lambda t: [t]) if joined else re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
        self.memo: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        """The pieces and scores of a sentencepiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls(((model.id_to_piece(i), model.get_score(i)) for i in ids), any(map(model.is_byte, range(model.get_piece_size()))))

    def count_part(self, text: str) -> int:
        """Pieces of a part; only places that a piece can still reach back to are kept."""
        found = self.automaton.iter(text) if self.has_pieces else iter(())  # by their ends, the longest first
        match, kept = next(found, None), self.longest + 1
        best, counts = [0.0] * kept, [0] * kept  # of the best path to each place
        unknown = False  # whether the path to the last place ends in an unknown character
        for end, character in enumerate(text):
            last, top, count, strange = end % kept, None, 0, False
            while match and match[0] == end:
                length, score = match[1]
                at = (end + 1 - length) % kept
                if top is None or best[at] + score > top:
                    top, count = best[at] + score, counts[at] + 1
                match = next(found, None)
            if character not in self.single and (top is None or best[last] + self.unknown > top):
                top, strange = best[last] + self.unknown, True
                # Unknown characters become their bytes, or one token for a run of them.
                count = counts[last] + (len(character.encode()) if self.byte_fallback else not unknown)
            best[(end + 1) % kept], counts[(end + 1) % kept], unknown = top, count, strange
        return counts[len(text) % kept]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; blanks count as in the vocabulary, with one put before the text."""
        if not text:
            return 0
        total, memo = 0, self.memo
        for part in self._parts(BLANK + text.replace(" ", BLANK)):
            n = memo.get(part)
            if n is None:
                n = self.count_part(part)
                if len(part) <= LONGEST_KEPT:
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    memo[part] = n
            total += n
        return total


_counters: dict[str, UnigramCounter] = {}


def token_count(path: str, text: str = "text") -> Column:
    """Number of tokens of each whole text; 0 for an empty or null one.  ``path`` must be readable on every executor."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if path not in _counters:
            _counters[path] = UnigramCounter.from_file(path)
        return texts.map(_counters[path].count).astype("int64")

    return count(F.coalesce(F.col(text).cast("string"), F.lit("")))


def with_token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_chars, n_tokens`` of every row of ``docs``, repeated ones too."""
    return docs.select(
        "doc_id", F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_chars"), token_count(path).alias("n_tokens")
    )
