"""Tasks get no more rows as a table grows."""

import re

import pytest

from cellscope import schemas
from cellscope.operators import concurrency as cc
from cellscope.operators import mobility as mob
from cellscope.operators import spreading
from cellscope.operators import stations as st
from cellscope.operators.quality import log_defect_counts
from cellscope.streaming import queries as streaming

# Made up for the test: 400 sessions of 20 subscribers at 8 stations.
SESSIONS = [
    (i * 7_000, i * 7_000 + 25_000, f"s{i % 8}", f"u{i % 20}", 120.09, 30.31, "success" if i % 3 else "tcp", False, 10, "SET0820")
    for i in range(400)
]


@pytest.fixture
def sessions(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    return spark.createDataFrame(SESSIONS, schemas.CONN_LOG)


def dealt(df) -> list[int]:
    """To how many tasks rows are dealt out, for each aggregate or join that would otherwise follow a scan."""
    return [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())]


def test_slot_concurrency(sessions):
    found = cc.slot_concurrency_of_sessions(sessions)
    assert dealt(found) == [40]
    present = {(s[2], s[3], slot) for s in SESSIONS for slot in range(s[0] // 10_000, s[1] // 10_000 + 1)}
    assert {(r.station_id, r.slot): r.n_users for r in found.collect()} == {
        (station, slot): sum((station, f"u{u}", slot) in present for u in range(20)) for station, _, slot in present
    }


def test_hops_of_repeated_sightings(sessions):
    """Sightings move to their hour once, where repeats go and the rest is paired."""
    seen = mob.region_sightings(sessions)
    found = mob.station_hops(seen.union(seen), tasks=7)
    assert set(dealt(found)) == {7}
    assert "hashpartitioning(imsi" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, mob.station_hops(mob.distinct_sightings(seen)).collect()))


def test_hops_are_shuffled_once_in_plain_columns(sessions):
    """No struct of a sighting is shuffled beside its columns, and no part of a hop that isn't asked for."""
    found = mob.station_hops(mob.region_sightings(sessions)).select("imsi", "src", "dst")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "struct" not in plan and "lead(lon" not in plan


def test_defect_counts(sessions):
    found = log_defect_counts(sessions.union(sessions.limit(30)))
    assert dealt(found) == [43]
    assert [(r.n_rows, r.n_repeats) for r in found.collect()] == [(430, 30)]


def test_success_by_concurrency(sessions):
    found = st.success_by_concurrency(sessions, cc.slot_concurrency_of_sessions(sessions))
    assert set(dealt(found)) == {40}
    assert sum(r.n_conn for r in found.collect()) == 400


def test_streamed_presence(sessions):
    masks = streaming._merged_presence(streaming._presence(sessions).union(streaming._presence(sessions)))
    stored = 2 * len({(s[2], s[3], quarter) for s in SESSIONS for quarter in range(s[0] // 900_000, s[1] // 900_000 + 1)})
    assert dealt(masks)[0] == -(-stored // 10)
    assert sorted(map(tuple, masks.collect())) == sorted(map(tuple, cc.presence_masks(sessions).collect()))


def test_stays(sessions):
    found = cc.stays(sessions)
    assert dealt(found) == [40]
    assert found.count() == 400
