"""Compression rules, WARC archives and the mixture of sources."""

import base64
import gzip
import hashlib
import io
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
import zstandard

from cellscope.llm import compression, mixing, queries, warc

SCHEMA_NAMES = [c.split()[0] for c in compression.SCHEMA.split(", ")][1:]


def counts(text):
    """The same counts, straight from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_compression_rules(spark, documents, clashing, prose):
    noise = base64.b85encode(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(400))).decode()
    texts = [
        None, "", " \n\t", "a b c a b c d\na b\na b\n \n", "é ß #$ | x\x0bx", prose(400, 1), "word " * 4000,
        " ".join(noise[i : i + 9] for i in range(0, len(noise), 9)), prose(20_000, 2), prose(49, 3), prose(400, 1),
        prose(700, 5) + "\n" + ("ha" * 9000 + " ") * 3,
    ]
    got = {r.doc_id: r for r in compression.compression_rules(clashing(documents(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert [i for i in got if got[i].kept] == [5, 8, 10]
    assert not got[7].base_failed  # noise fails by its ratio alone
    assert not got[11].base_failed and got[11].n_bad_chunks > 5
    assert compression.compression_rules(documents([])).count() == 0


def test_the_end_of_a_text_is_checked_too(prose):
    """Made-up spam behind sound prose."""
    squeeze = zstandard.ZstdCompressor(3)
    sound = prose(2000, 1)
    for spam, kept in (("buy now cheap pills " * 125, False), (sound[4096:6596], True)):
        got = dict(zip(SCHEMA_NAMES, compression.measure(sound[:4096] + spam, squeeze)))
        assert not got["base_failed"]
        assert (got["kept"], got["n_chunks"], got["n_bad_chunks"]) == (kept, 2, int(not kept))


@pytest.mark.parametrize("width", [4, 8, 76])
def test_base64_is_no_prose(prose, width):
    """Made-up bytes as base64, in words of one width: as whole documents and as half of one."""
    squeeze = zstandard.ZstdCompressor(3)
    kept = SCHEMA_NAMES.index("kept")
    code = base64.b64encode(random.Random(3).randbytes(30_000)).decode()
    code = " ".join(code[i : i + width] for i in range(0, len(code), width))
    for size in (384, 512, 1024, 3000, 4096, 8000, 16_000, 30_000):
        assert not compression.in_band(size, len(squeeze.compress(code[:size].encode())))
    for text in (code[:8000], code[:16_000], code[:30_000], prose(3000, 4)[:15_000] + " " + code[:15_000]):
        assert not compression.measure(text, squeeze)[kept]


PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, clashing, tmp_path):
    html = {1: "<p>a</p>", 2: "<p>é\r\n\r\n</p>", 3: "<p>a</p>", 4: None, 5: "", 6: "<p>a</p>", 7: "x" * 300_000}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/ü {i}\r\nX: y", h) for i, h in html.items()], PAGES)
    for least in (0, 5):
        archives = warc.write_archives(clashing(pages), str(tmp_path / str(least)), "2020-01-01T00:00:00Z", least)
        got = {r.page_id: r for r in warc.read_archives(archives).collect()}
        refers = {1: 6, 3: 6} | ({4: 5} if least == 0 else {})
        for i, h in html.items():
            payload = (h or "").encode()
            assert got[i].payload_bytes == len(payload)
            assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (got[i].record_type, got[i].refers_to) == (("revisit", refers[i]) if i in refers else ("response", None))
            assert got[i].payload == (None if i in refers else payload)
            assert got[i].url is None if i == 2 else "\n" not in got[i].url
    empty = warc.write_archives(pages.limit(0), str(tmp_path / "none"), "2020-01-01T00:00:00Z")
    assert warc.read_archives(empty).count() == 0


def test_reader_takes_any_piece_size_and_finds_damage():
    packed = [warc.record(i, None, b"payload %d" % i * i, None, "2020-01-01T00:00:00Z") for i in range(5)]
    whole = b"".join(packed)
    for size in (1, 7, 1 << 16):
        assert len(list(warc.members(io.BytesIO(whole), size))) == 5
    assert [r["page_id"] for r in warc.read_records(io.BytesIO(whole))] == [0, 1, 2, 3, 4]
    for lost in range(1, len(packed[-1])):
        with pytest.raises(warc.DigestError):
            list(warc.read_records(io.BytesIO(whole[:-lost])))
    damaged = gzip.compress(gzip.decompress(packed[2]).replace(b"payload 2payload", b"payload 2paymoad"))
    with pytest.raises(warc.DigestError):
        list(warc.read_records(io.BytesIO(packed[0] + damaged)))


MIXTURES = {
    "third": {"third": 1 / 3} | {f"s{i:02}": 2 / 57 for i in range(19)},
    "equal": {str(i): 1 for i in range(64)},
    "one": {"a": 1},
    "heavy": {"a": 0.9, "b": 0.06, "c": 0.04},
    "uneven": {f"s{i:02}": 8 + (i * i * 7919) % 23 + i / 7 for i in range(17)},
}


@pytest.mark.parametrize("weights", MIXTURES.values(), ids=MIXTURES)
def test_every_source_stays_within_a_block_of_its_exact_share(spark, weights):
    """At every slot of more than 50 periods, though each period is scheduled by itself, and in all phases after that."""
    slots, total = 64, sum(weights.values())
    blocks = {s: int(w / total * 64 * 55) + 3 + i for i, (s, w) in enumerate(weights.items())}
    rows = list(mixing.phases(blocks, weights, slots))
    assert len(rows) <= len(weights) and rows[0][2] > 50 * slots
    got = sorted((r.slot, r.pool, r.block, r.phase) for r in mixing.block_slots(spark.createDataFrame(rows, mixing.PHASES), slots).collect())
    assert Counter(pool for _, pool, _, _ in got) == blocks and len({slot for slot, *_ in got}) == len(got)
    at = {slot: (pool, block) for slot, pool, block, _ in got}
    done = Counter()
    for _, first, length, _, sources in rows:
        active = [s for s, *_ in sources]
        share = {s: weights[s] / sum(weights[x] for x in active) for s in active}
        before = done.copy()
        for slot in range(first, first + length):
            if slot in at:
                pool, block = at[slot]
                assert block == done[pool]
                done[pool] += 1
            assert all(abs(done[s] - before[s] - (slot - first + 1) * share[s]) < 1 + 1e-9 for s in active)


@pytest.mark.parametrize("given", [False, True])
def test_small_sources_keep_their_own_targets(spark, given):
    """One large source and 40 small ones, too small for a slot each, of two sizes."""
    sizes = {"large": 1600} | {f"s{i:02}": 4 if i % 2 else 16 for i in range(40)}
    rows = [(1000 * k + i, "x" * 100, s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {s: n**0.5 for s, n in sizes.items()}
    weights = {s: w / sum(target.values()) for s, w in target.items()} if given else None
    got = sorted(mixing.mixed(docs, weights, slots=16, block_chars=100).collect(), key=lambda r: r.slot)
    assert len(got) == len(rows)
    # Until the smallest sources end, after 4 texts of each, all follow the root of their volume.
    read = Counter(r.source for r in got[: int(sum(target.values()))])
    for s, w in target.items():
        assert abs(read[s] - w) <= 2, s


def test_mixture_takes_every_row_once(spark, documents, clashing, prose):
    rows = [(i, prose(5 + i % 40, i)) for i in range(300)] + [(400, None), (401, ""), (401, ""), (None, "no id")]
    docs = clashing(documents(rows))
    options = {"weights": {"s0": 0.5, "s1": 0.3}, "slots": 16, "block_chars": 500}
    got = mixing.mixed(docs, **options).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    assert {r.pool for r in got} == {"=s0", "=s1", ""}
    # While all sources last, the volumes read so far follow the targets.
    ends = min(max(r.slot for r in got if r.pool == p) for p in ("=s0", "=s1", ""))
    volume = defaultdict(int)
    for r in got:
        if r.slot < ends:
            volume[r.pool] += r.chars
    share = volume["=s0"] / sum(volume.values())
    assert abs(share - 0.5) < 0.1
    ordered = mixing.in_mixed_order(docs, **options)
    assert ordered.columns == docs.columns
    slots = {r.doc_id: r.slot for r in got}
    read = [slots[r.doc_id] for r in ordered.collect()]
    assert read == sorted(read) and len(read) == len(rows)
    assert mixing.mixed(documents([])).count() == 0


def test_phases_need_no_python_workers(spark, capsys):
    pools = spark.sql("SELECT * FROM VALUES ('=a', 5000L, 2D), ('', 900L, 1D) AS t(pool, volume, target)")
    plan = mixing._plan(pools, slots=4, block_chars=100)
    plan.explain()
    assert "LocalTableScan" in capsys.readouterr().out
    want = list(mixing.phases({"=a": 50, "": 9}, {"=a": 2.0, "": 1.0}, 4))
    assert [(*r[:-1], [tuple(s) for s in r.sources]) for r in plan.collect()] == want


def test_mixture_without_weights_favours_small_sources(spark, documents, prose):
    rows = [(3 * i, prose(60, i)) for i in range(200)] + [(3 * i + 1, prose(60, i)) for i in range(50)]
    got = mixing.mixed(documents(rows), slots=12, block_chars=400).collect()
    small = max(r.slot for r in got if r.source == "s1")
    early = [r.source for r in got if r.slot <= small]
    assert 0.25 < early.count("s1") / len(early) < 0.42  # a third, against a fifth of the volume


def test_exact_copies_match_sql(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    got = sorted(tuple(r) for r in queries.exact_copies(spark, folder).collect())
    assert got == sorted(con.execute(queries.EXACT_COPIES_SQL).fetchall())
