"""Streaming queries end equal to the batch queries over the whole table.

The log is shuffled and cut into files that arrive in two waves; the
stream is stopped between the waves and restarted from its checkpoint, so
late records, records split across batches and the restart are all
exercised.
"""

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellscope.operators import concurrency as cc
from cellscope.operators import mobility as mob
from cellscope.plans import concurrency, mobility, stations
from cellscope.plans._inputs import conn_log
from cellscope.streaming import changelog
from cellscope.streaming import queries as sq
from oracle import normalized


def _arrive(root, table, name, pieces, first, last):
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def _pieces(path, n):
    table = pq.read_table(path)
    # Any order: a fixed pseudo-random permutation, then repeat some rows in a later file.
    order = [(i * 7919) % table.num_rows for i in range(table.num_rows)]
    shuffled = table.take(pa.array(order))
    size = -(-shuffled.num_rows // n)
    pieces = [shuffled.slice(i * size, size) for i in range(n)]
    pieces[-1] = pa.concat_tables([pieces[-1], pieces[0].slice(0, 50)])
    return pieces


CASES = [
    ("streaming_slot_concurrency", concurrency.slot_concurrency),
    ("streaming_hourly_load", concurrency.hourly_load),
    ("streaming_station_kpi", stations.station_kpi),
    ("streaming_edge_traffic", mobility.edge_weights),
    ("streaming_stays", lambda spark, folder: cc.stays(conn_log(spark, folder))),
]


@pytest.mark.parametrize("compact_every", [2, 50])
@pytest.mark.parametrize("name,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_equals_batch(spark, data_root, name, batch, compact_every, monkeypatch):
    monkeypatch.setattr(changelog, "COMPACT_EVERY", compact_every)
    src = os.path.join(data_root, "odd", "conn_log.parquet")
    pieces = _pieces(src, 5)
    root = tempfile.mkdtemp(prefix="stream-src-")
    _arrive(root, None, "conn_log", pieces, 0, 2)
    getattr(sq, name)(spark, root, max_files_per_trigger=1)
    _arrive(root, None, "conn_log", pieces, 2, 5)
    got = getattr(sq, name)(spark, root, max_files_per_trigger=1)
    want = batch(spark, root)
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())
    # A further run with nothing new changes nothing.
    again = getattr(sq, name)(spark, root, max_files_per_trigger=1)
    assert normalized(again.select(*want.columns).collect()) == normalized(want.collect())


@pytest.fixture
def two_batches(spark):
    """Made-up sightings of three subscribers; those of the second batch fall between, before and after the first ones."""
    spots = [(i, i * i % 5) for i in range(60)]
    rows = [(f"u{i % 3}", i * 1_700_000 % 20_000_000, f"s{at}", 120.1 + at / 100, 30.2 + at / 100) for i, at in spots]
    return [spark.createDataFrame(part, mob.SIGHTING_COLUMNS) for part in (rows[::2], rows[1::2])]


def test_changes_of_edges_come_from_one_pairing(two_batches):
    def graph(sightings):
        return Counter({tuple(r)[:3]: r.n_hops for r in mob.edge_traffic(mob.hop_distances(mob.station_hops(sightings))).collect()})

    old, new = two_batches
    want = graph(old.union(new))
    want.subtract(graph(old))
    found = sq.edge_deltas(old, new)
    assert {tuple(r)[:3]: r.n_hops for r in found.collect()} == {edge: n for edge, n in want.items() if n}
    # Two windows inside the hours, one for each part of the hops, and one across them.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 3


def test_first_batch_is_not_joined(spark, two_batches, tmp_path):
    _, new = two_batches
    nothing = changelog.read_part(spark, f"{tmp_path}/changes", "sightings", new.schema).drop("batch_id")
    found = sq.edge_deltas(nothing, new)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sum(r.n_hops for r in found.collect()) == new.count() - 3


def test_ingest_each_usable_line_once(spark, data_root):
    src = os.path.join(data_root, "odd", "raw_lines.parquet")
    pieces = _pieces(src, 3)
    root = tempfile.mkdtemp(prefix="stream-src-")
    _arrive(root, None, "raw_lines", pieces, 0, 1)
    sq.streaming_ingest(spark, root, max_files_per_trigger=1)
    _arrive(root, None, "raw_lines", pieces, 1, 3)
    got = sq.streaming_ingest(spark, root, max_files_per_trigger=1)
    from cellscope.sources import rawlog
    lines = spark.read.parquet(os.path.join(root, "raw_lines.parquet"))
    want = rawlog.typed_log_rows(lines, "SET0822")
    assert normalized(got.collect()) == normalized(want.collect())
    assert got.count() < lines.count()
