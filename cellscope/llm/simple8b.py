"""Simple-8b coding of non-negative integers into 64-bit words, with numpy.

A word holds a 4-bit selector and 60 bits of payload.  The selector says how
many integers the payload holds and how wide each is.  An integer of over 60
bits follows its escape word as a raw word.  Blocks of a fixed number of
integers start at a word of their own, so the block offsets allow a reader to
decode any block, or all of them at once.
"""

from __future__ import annotations

import numpy as np

#: Integers per word by selector, most first; each gets 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
#: The fullest selector with room for a value of so many bits.
SELECTOR_OF_BITS = np.array([next((s for s, width in enumerate(WIDTHS) if width >= bits), ESCAPE) for bits in range(66)], np.uint8)
BLOCK = 1024


def encode(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``values`` (unsigned 64-bit) and the word offset of each block of ``block`` values."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The fullest selector that fits each value, then each run of values: that of a longer run
    # is the greater one of two shorter runs that cover it.
    fits = SELECTOR_OF_BITS[np.frexp(values.astype(np.float64))[1]]
    room = (block - np.arange(min(n, block))).astype(np.int32)
    room = np.tile(room, -(-n // len(room)))[:n]
    choice, length = np.where(fits == ESCAPE, ESCAPE, len(COUNTS) - 1).astype(np.uint8), 1
    for s in range(len(COUNTS) - 2, -1, -1):
        more = COUNTS[s] - length
        if len(fits) <= more:
            break
        fits, length = np.maximum(fits[:-more], fits[more:]), COUNTS[s]
        fitting = fits <= s
        if not fitting.any():
            break  # a fuller selector has less room for more values
        np.copyto(choice[: len(fits)], s, where=fitting & (room[: len(fits)] >= length))
    taken = np.append(COUNTS, [0, 1])[choice]
    # Follow the words of all blocks side by side.
    place, ends, steps = np.arange(0, n, block), np.minimum(np.arange(0, n, block) + block, n), []
    while len(place):
        steps.append(place)
        place = place + taken[place]
        going = place < ends
        place, ends = place[going], ends[going]
    starts = np.sort(np.concatenate(steps))
    chosen = choice[starts]
    lengths = 1 + (chosen == ESCAPE)
    words_at = np.cumsum(lengths) - lengths
    words = np.zeros(int(lengths.sum()), np.uint64)
    words[words_at] = chosen.astype(np.uint64) << np.uint64(60)
    words[words_at[chosen == ESCAPE] + 1] = values[starts[chosen == ESCAPE]]
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(chosen == s)
        if len(mine):
            payload = words[words_at[mine]]
            for k in range(count):
                payload |= values[starts[mine] + k] << np.uint64(k * width)
            words[words_at[mine]] = payload
    return words, words_at[np.searchsorted(starts, np.arange(0, n, block))]


def decode(words: np.ndarray) -> np.ndarray:
    """Values of one or more whole blocks, all words unpacked together."""
    words = np.asarray(words, dtype=np.uint64)
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    raw = _raw_words(selectors)
    counts = np.append(COUNTS, [0, 1])[selectors]
    counts[raw] = 0
    first = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero((selectors == s) & ~raw)
        mask = np.uint64((1 << int(width)) - 1)
        for k in range(count if len(mine) else 0):
            values[first[mine] + k] = (words[mine] >> np.uint64(k * width)) & mask
    escapes = np.flatnonzero((selectors == ESCAPE) & ~raw)
    values[first[escapes]] = words[escapes + 1]
    return values


def _raw_words(selectors: np.ndarray) -> np.ndarray:
    """True for words that hold an escaped value, whose top bits may look like any selector."""
    raw = np.zeros(len(selectors), bool)
    for i in np.flatnonzero(selectors == ESCAPE).tolist():
        if not raw[i]:
            raw[i + 1] = True
    return raw
