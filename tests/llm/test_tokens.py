"""Token ids, files of them, packed sequences and counts against the tokenizer libraries."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from cellscope.llm import mixing, packing, simple8b, token_counts, token_files, tokens
from cellscope.llm.tokens import WordEncoder, tokenized

TEXTS = [
    None, "", " ", "  two  blanks ", "It's Élan, naïve—yes!!\nNew\r\n\n line\t\x1ctab", "ΣΑΣ 漢字 é 　 x", "a" * 5000,
    "<|endoftext|> is text", " a   b \n\n \nc ¿d\u3000 e \x85f \x1cg ", "\n x\xa0 \xa0y ", "x%%% y&&& 12345 3.14", "word " * 20_000, "same", "same",
]


def ids_of(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_whole_text_encoding(spark, documents, clashing, tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    rows = tokenized(clashing(documents(TEXTS)), path, 7).collect()
    got = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in rows}
    assert got == dict(enumerate(ids_of(path, TEXTS, 7)))


def test_small_memo_gives_the_same_ids(tokenizers_dir, prose):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = [prose(50, i).encode() for i in range(20)]
    small, large = WordEncoder(path, memo_words=10), WordEncoder(path)
    assert list(map(small.encode, texts)) == list(map(large.encode, texts))


def test_idle_workers_forget_their_words(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.01)
    encode = tokens.encoding(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 7)
    texts = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [b"some words"]})
    first = list(encode(iter([texts])))
    tokens._release.join(60)
    assert not tokens._encoders
    assert list(encode(iter([texts]))) == first


@pytest.mark.parametrize("seed", range(12))
def test_simple8b_round_trip(seed):
    rng = np.random.default_rng(seed)
    top = [1, 2, 50, 60_000, 2**32, 2**60, 2**64 - 1][seed % 7]
    values = rng.integers(0, top, int(rng.integers(0, 5000)), dtype=np.uint64, endpoint=True)
    values[rng.random(len(values)) < 0.05] = 2**64 - 1 if seed % 2 else 3
    words, offsets = simple8b.encode(values, block=256)
    assert (simple8b.decode(words) == values).all()
    ends = np.append(offsets[1:], len(words))
    for b, (start, end) in enumerate(zip(offsets, ends)):
        assert (simple8b.decode(words[start:end]) == values[256 * b : 256 * (b + 1)]).all()


def test_small_ids_share_words():
    words, _ = simple8b.encode(np.ones(1020, np.uint64))
    assert len(words) == 17


def test_token_files(spark, documents, clashing, tokenizers_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RUN_IDS", 2 * simple8b.BLOCK)
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    docs = clashing(documents(TEXTS).orderBy(F.rand(1)))
    files = token_files.write_token_files(docs, str(tmp_path / "new"), path, end_id=0)
    got = sorted(token_files.read_token_files(files).collect())
    want, start = [], 0
    for i, ids in enumerate(ids_of(path, TEXTS, 0)):
        want.append((i, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [(r.doc_id, r.start, bytes(r.tokens)) for r in got] == want
    lost = documents([(5, "five"), (None, "no id"), (-3, "three"), (None, None)])
    files = token_files.write_token_files(lost, str(tmp_path / "lost"), path, end_id=0)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, -3, 5]
    none = token_files.write_token_files(documents([]), str(tmp_path / "none"), path, end_id=0)
    assert token_files.read_token_files(none).count() == 0


def examples(spark, rows):
    data = [(i, None if t is None else bytearray(np.array(t, "<u4").tobytes()), loss) for i, t, loss in rows]
    return spark.createDataFrame(data, "doc_id long, tokens binary, loss_tokens long")


def sequences(pieces):
    found = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        found.setdefault(p.sequence_id, []).append(p)
    for parts in found.values():
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
    return found


def test_packing_keeps_every_token_and_pads_nothing(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(9000) for _ in range(rng.choice([1, 5, 40, 300, 3000]))], None) for i in range(400)] + [(900, None, None), (901, [], 5)]
    pieces = packing.pack(examples(spark, rows), max_tokens=512).collect()
    tokens = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(tokens.setdefault(p.doc_id, []))
        tokens[p.doc_id] += ids
    assert tokens == {i: t for i, t, _ in rows if t}
    for parts in sequences(pieces).values():
        length = sum(p.length for p in parts)
        assert length <= 512 and length & (length - 1) == 0


def test_packed_texts_hold_their_ids(spark, documents, clashing, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokens = {}
    for p in sorted(packing.pack_texts(clashing(documents(TEXTS)), path, 2).collect(), key=lambda p: (p.doc_id, p.start)):
        tokens.setdefault(p.doc_id, []).extend(np.frombuffer(p.tokens, "<u4").tolist())
        assert p.offset + p.length <= 4096
    assert tokens == dict(enumerate(ids_of(path, TEXTS, 2)))
    assert packing.pack_texts(documents([]), path, 2).count() == 0


def test_packing_holds_all_limits_together(spark):
    """Instruction examples: a prompt without loss and an answer with it."""
    rng = random.Random(2)
    rows = [(i, list(range(n)), min(n, rng.choice([0, 5, 60]))) for i, n in enumerate(rng.choices([10, 50, 90, 200, 700], k=300))]
    loss = {i: (len(t), k) for i, t, k in rows}
    for cut in (True, False):
        found = sequences(packing.pack(examples(spark, rows), 512, 6, 128, cut=cut).collect())
        for parts in found.values():
            bearing = sum(max(0, p.start + p.length - max(p.start, loss[p.doc_id][0] - loss[p.doc_id][1])) for p in parts)
            assert sum(p.length for p in parts) <= 512 and len(parts) <= 6 and bearing <= 128
        assert sum(p.length for parts in found.values() for p in parts) == sum(n for n, _ in loss.values())
        if not cut:
            assert all(p.length == p.doc_tokens for parts in found.values() for p in parts if p.doc_tokens <= 512)


def test_counts_equal_unigram_tokenizer(tokenizers_dir, prose):
    vocabulary = [("<unk>", 0.0), ("▁", -2.0), ("▁ta", -3.0), ("ta", -3.0), ("t", -4.0), ("a", -4.0), ("ri", -3.5), ("r", -1.75), ("i", -1.75), ("mon", -5.0), ("▁tari", -6.5), ("el", -4.0), ("ver", -4.0), ("é", -6.0)]
    exact = Tokenizer(models.Unigram(vocabulary, 0, False))
    counter = token_counts.UnigramCounter(vocabulary[1:], byte_fallback=False)
    for text in ["tari", "riri ta", "monél veré", "é  é", *(prose(30, i).translate({ord(c): None for c in "solvdnkpu"}) for i in range(30))]:
        shown = token_counts.BLANK + text.replace(" ", token_counts.BLANK)
        tokens = exact.encode(shown).tokens
        assert counter.count(text) == len(tokens), (text, tokens)


def test_counts_of_the_model_file(spark, documents, clashing, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    counter = token_counts.UnigramCounter.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(clashing(documents(TEXTS)), path).collect()}
    assert got[0] == got[1] == 0 and got[len(TEXTS) - 2] == got[len(TEXTS) - 1] > 0
    for i, text in enumerate(TEXTS):
        if text and len(text) < 1000:  # the whole text at once gives the same as word by word
            assert got[i] == counter.count_part(token_counts.BLANK + text.replace(" ", token_counts.BLANK))
    assert token_counts.with_token_counts(documents([]), path).count() == 0


def test_memory_of_a_text_without_blanks(tokenizers_dir):
    counter = token_counts.UnigramCounter.from_file(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    text = "abcdefgh" * 40_000
    tracemalloc.start()
    counter.count(text)
    assert tracemalloc.get_traced_memory()[1] < 10 * len(text)
    tracemalloc.stop()


def test_no_example_waits_for_ever():
    """One short example among long ones, which always point more towards an empty sequence."""
    packer, pieces = packing._Packer((512, 1024, 512), False, 0), []
    packer.add([(-1, b"\0" * 4 * 3, 3)])
    for k in range(20):
        packer.add([(packing.POOL * k + i, b"\0" * 4 * 510, 510) for i in range(packing.POOL)])
        pieces += packer.drain(packing.POOL, packing.POOL_TOKENS)
    came = [p[0] for p in pieces]
    assert came.index(-1) < packing.MOST_LATER + packing.POOL


def test_packed_sequences_follow_the_mixture(spark, documents, tokenizers_dir, prose, tmp_path):
    """Sources are written one after another; the sequences take turns all the same."""
    rows = [(k * 10_000 + i, prose(20, i), s) for k, s in enumerate("abc") for i in range(6000 if s == "a" else 1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.repartitionByRange(6, "doc_id").write.parquet(str(tmp_path / "docs"))
    mixed = mixing.in_mixed_order(spark.read.parquet(str(tmp_path / "docs")), block_chars=4000)
    pieces = packing.pack_texts(mixed, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 2).collect()
    source = {i: s for i, _, s in rows}
    order = [(source[p.doc_id], p.length) for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    # Roots of the volumes: 2 to 1 to 1, until b and c end after two thirds of all texts.
    total = sum(n for _, n in order)
    read, early = Counter(), 0
    for s, n in order:
        if early < total / 2:
            read[s] += n
            early += n
    assert abs(read["a"] / early - 0.5) < 0.05 and abs(read["b"] - read["c"]) < 0.05 * early
