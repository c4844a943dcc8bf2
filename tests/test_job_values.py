"""Values of the writing jobs, from a small made-up log with known answers."""

import pytest

from cellscope import schemas
from cellscope.plans import jobs

T0 = 1345478400000  # midnight, 2012-08-21 in Shanghai
SITE = {"lon": 120.09, "lat": 30.31}
ROWS = [
    # u1 is on station a from second 0 to 25 (slots 0-2) twice over, and at b one minute later.
    {"start_ms": T0, "end_ms": T0 + 25_000, "station_id": "a", "imsi": "u1", "log_set": "SET0821", **SITE},
    {"start_ms": T0, "end_ms": T0 + 25_000, "station_id": "a", "imsi": "u1", "log_set": "SET0820", **SITE},
    {"start_ms": T0 + 60_000, "end_ms": T0 + 60_000, "station_id": "b", "imsi": "u1", "log_set": "SET0821", "lon": 120.095, "lat": 30.315},
    # u2 shares the first slot and comes from outside the site box.
    {"start_ms": T0 + 5_000, "end_ms": T0 + 9_000, "station_id": "a", "imsi": "u2", "log_set": "SET0821", **SITE},
    {"start_ms": T0 - 5_000, "end_ms": None, "station_id": "c", "imsi": "u2", "log_set": "SET0821", "lon": 120.2, "lat": 30.2},
]


def raw_line(row):
    end = "-" if row["end_ms"] is None else f"{row['end_ms'] / 1000:.3f}"
    fields = [f"{row['start_ms'] / 1000:.3f}", end, row["station_id"], row["imsi"], *["-"] * 21, str(row["lon"]), str(row["lat"])]
    return "\t".join(fields)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("network"))
    rows = [tuple(r.get(c) for c in schemas.CONN_LOG_COLUMNS) for r in ROWS]
    spark.createDataFrame(rows, schemas.CONN_LOG).coalesce(1).write.parquet(f"{path}/conn_log.parquet")
    lines = [("x.log", i + 1, text) for i, text in enumerate([*map(raw_line, ROWS), "junk"])]
    spark.createDataFrame(lines, schemas.RAW_LINES).coalesce(1).write.parquet(f"{path}/raw_lines.parquet")
    return path


def test_concurrency_job(spark, folder):
    got = {(r.station_id, str(r.day), r.hour): r.user_slots for r in jobs.concurrency_job(spark, folder).collect()}
    assert got == {("a", "2012-08-21", 0): 4, ("b", "2012-08-21", 0): 1}


@pytest.mark.parametrize("job", [jobs.mobility_job, jobs.write_edge_traffic])
def test_movement_jobs(spark, folder, job):
    got = {(r.src, r.dst): (r.n_hops, round(r.distance_km, 2)) for r in job(spark, folder).collect()}
    assert got == {("a", "b"): (1, 0.73), ("c", "a"): (1, 16.16)}


def test_site_extract(spark, folder):
    got = sorted((r.station_id, r.imsi, float(r.start_s), float(r.end_s)) for r in jobs.write_region_sessions(spark, folder).collect())
    s = T0 / 1000
    assert got == [("a", "u1", s, s + 25), ("a", "u1", s, s + 25), ("a", "u2", s + 5, s + 9), ("b", "u1", s + 60, s + 60)]


def test_distinct_sessions(spark, folder):
    got = {(r.imsi, r.station_id): r.log_set for r in jobs.distinct_sessions(spark, folder).collect()}
    assert got == {("u1", "a"): "SET0820", ("u1", "b"): "SET0821", ("u2", "a"): "SET0821", ("u2", "c"): "SET0821"}


def test_ingest_adds_the_usable_lines(spark, folder):
    got = sorted((r.log_set, r.start_ms, r.imsi) for r in jobs.ingest_log_set(spark, folder).collect())
    assert got == sorted([(r["log_set"], r["start_ms"], r["imsi"]) for r in ROWS] + [("SET0822", r["start_ms"], r["imsi"]) for r in ROWS])
