"""Alignment of two tokenizers against a plain version that compares all byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cellscope.llm import alignment
from cellscope.llm.perfect_hash import PerfectHash

TEXTS = [
    None, "", " ", "a", "The cat sat.", "The cat sat.", "two  blanks", " leading", "trailing ", "line\nbreak\n\n next\ttab \n x",
    "naïve café — “quotes” 日本語 🙂🙂", "a ▁ mark that a piece spells as a blank", "<|endoftext|> </s> <0x41>", "x" * 3000, "don't 123,456.78%", "word " * 3000 + "end",
]


def plain(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {b: c for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    for b in range(256):
        if b not in letters:
            letters[b] = chr(256 + sum(x not in range(33, 127) and x not in range(161, 173) and x not in range(174, 256) for x in range(b)))
    of_letter = {c: b for b, c in letters.items()}
    results, docs_with = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spell_a = [bytes(of_letter[c] for c in first.id_to_token(i)) for i in a]
        spell_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(spell_a) == b"".join(spell_b) == (" " + text).encode():
            results.append(None)
            continue
        ranges = []
        for spelled in (spell_a, spell_b):
            ends = np.cumsum([len(x) for x in spelled])
            ranges.append(list(zip(ends - [len(x) for x in spelled], ends)))
        links, j = [], 0
        for i, (start, end) in enumerate(ranges[0]):
            while ranges[1][j][1] <= start:
                j += 1
            k = j
            while k < len(b) and ranges[1][k][0] < end:
                links.append((a[i], b[k]))
                k += 1
        common = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        groups, last = [], 0
        for end in common:
            inside = [[str(x) for x, (s, e) in zip(ids, r) if last <= s and e <= end] for ids, r in zip((a, b), ranges)] if len(common) < 500 else None
            groups.append(inside and "|".join(",".join(x) for x in inside))
            last = end
        docs_with.update(set(links))
        results.append((len(a), len(b), len(common), links, groups))
    best = defaultdict(int)
    for (x, _), n in docs_with.items():
        best[x] = max(best[x], n)
    rows = []
    for r in results:
        if r is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, n_groups, links, groups = r
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if None not in groups else None
            rows.append((n_a, n_b, n_groups, len(links), sum(docs_with[x] == best[x[0]] for x in links), sum(docs_with[x] for x in links), digest))
    return rows


@pytest.mark.parametrize("held_pairs", [alignment.HELD_PAIRS, 100])
def test_alignment_of_odd_texts(spark, documents, clashing, tokenizers_dir, prose, held_pairs):
    texts = TEXTS + [prose(60, i) for i in range(40)]
    paths = [os.path.join(tokenizers_dir, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned(clashing(documents(texts)), *paths, held_pairs).collect()}
    want = plain(texts, tokenizers_dir)
    assert len(got) == len(texts)
    for i, expected in enumerate(want):
        assert got[i][:6] == expected[:6], texts[i]
        assert expected[6] in (None, got[i][6]), texts[i]
    assert alignment.aligned(documents([]), *paths).count() == 0


def test_perfect_hash_is_minimal_and_verified():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 50_000, dtype=np.uint64))
    made = PerfectHash(keys)
    assert sorted(made.index(keys).tolist()) == list(range(len(keys)))
    assert (made.keys[made.index(keys)] == keys).all()
    others = np.setdiff1d(keys + np.uint64(1), keys)
    assert (made.index(others) == -1).all()
    assert len(PerfectHash(np.zeros(0, np.uint64)).index(keys[:3])) == 3
