"""Quality rules from how well a text compresses, beside simple counts of its words and lines.

Prose of a given length compresses to a narrow band of ratios.  Repetitive
text falls below the band and random or encoded text above it.  Chunks
catch a bad passage inside a long document whose whole ratio looks sound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Limits of compressed size / size by length: (bytes up to, lowest, highest ratio).  Short texts
#: compress less, for the frame and the first occurrence of every word weigh more, and under 64
#: bytes the ratio tells nothing.  From 256 bytes on, the highest ratio lies between those of prose
#: and of base64 text, about 0.7 to 0.75 in long texts; shorter ones of both kinds overlap.
#: The last band holds for any length.
BANDS = (
    (64, 0.0, 9.9), (256, 0.35, 1.25), (384, 0.30, 0.82), (512, 0.30, 0.78), (1024, 0.30, 0.735),
    (4096, 0.25, 0.66), (16384, 0.22, 0.65), (None, 0.18, 0.65),
)
CHUNK_BYTES = 4096
#: The share of a document's bytes that may lie in chunks outside the band of their length.
MAX_BAD_CHUNKS = 0.2
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long"
)


def in_band(size: int, compressed: int, bands: tuple = BANDS) -> bool:
    """Whether a text of ``size`` bytes compresses as prose of that length does."""
    low, high = next((low, high) for upto, low, high in bands if upto is None or size <= upto)
    return low * size <= compressed <= high * size or size == 0


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of consecutive words found at least twice in the text."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for at, found in enumerate(windows):
        if counts[found] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def measure(text: str, squeeze: zstandard.ZstdCompressor, chunk_bytes: int = CHUNK_BYTES, bands: tuple = BANDS) -> tuple:
    """The columns of :data:`SCHEMA` after ``doc_id`` for one text."""
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    lines = [x for x in raw.split(b"\n") if x.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    compressed = len(squeeze.compress(raw))
    # The last chunk is what remains, so it counts by its bytes.
    chunks = [raw[at : at + chunk_bytes] for at in range(0, len(raw), chunk_bytes)] if len(raw) > chunk_bytes else []
    bad = [len(c) for c in chunks if not in_band(len(c), len(squeeze.compress(c)), bands)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        not failed and in_band(len(raw), compressed, bands) and sum(bad) <= MAX_BAD_CHUNKS * len(raw),
        compressed / len(raw) if raw else None,
        len(chunks),
        len(bad),
    )


def compression_rules(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bands: tuple = BANDS, level: int = 3) -> DataFrame:
    """Word counts, repetition and the compression verdict of each whole text.

    ``kept`` is false for texts of under 50 words, for those more than half of
    whose words repeat an earlier three-word run, and for those outside the
    compression bands.  A null text counts as empty and isn't kept.  Rows
    come back one for one, repeated ones too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level)
        for batch in batches:
            rows = [measure(t.as_py() or "", squeeze, chunk_bytes, bands) for t in batch.column(1)]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            kinds = {"base_failed": pa.bool_(), "kept": pa.bool_(), "ratio": pa.float64()}
            columns = list(zip(*rows)) or [()] * (len(names) - 1)
            arrays = [pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names[1:], columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
