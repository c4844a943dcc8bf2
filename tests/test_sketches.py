"""Approximate aggregates stay within their stated error of the exact answer."""

import math
import os

import pytest

from cellscope.operators import sketches
from cellscope.plans import analytics
from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_users_within_five_percent(spark, folder):
    got = {(r.station_id, str(r.day), r.hour): (r.n_rows, r.n_users_approx)
           for r in analytics.approx_station_hour_users(spark, folder).collect()}
    exact = duck(folder).execute("""
        SELECT station_id,
               CAST(((TIMESTAMP '1970-01-01' + to_milliseconds(start_ms)) AT TIME ZONE 'UTC'
                     AT TIME ZONE 'Asia/Shanghai') AS DATE)::VARCHAR,
               hour((TIMESTAMP '1970-01-01' + to_milliseconds(start_ms)) AT TIME ZONE 'UTC'
                     AT TIME ZONE 'Asia/Shanghai'),
               count(*), count(DISTINCT imsi)
        FROM conn_log WHERE station_id IS NOT NULL AND imsi IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for s, d, h, n, users in exact:
        n_rows, approx = got[(s, d, h)]
        assert n_rows == n
        assert abs(approx - users) <= max(0.05 * users, 2)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_session_length_quantiles_within_one_percent_rank(spark, folder):
    rows = duck(folder).execute("""
        SELECT station_id, list(end_ms - start_ms) FROM conn_log
        WHERE station_id IS NOT NULL AND end_ms IS NOT NULL AND end_ms >= start_ms GROUP BY 1""").fetchall()
    lengths = dict(rows)
    got = analytics.approx_session_length_quantiles(spark, folder).collect()
    assert len(got) == len(lengths)
    for r in got:
        vals = lengths[r.station_id]
        assert r.n_sessions == len(vals)
        assert _rank_ok(vals, r.p50_ms, 0.5) and _rank_ok(vals, r.p95_ms, 0.95)


def test_response_quantiles_within_one_percent_rank(spark, folder):
    rows = duck(folder).execute("""
        SELECT station_id, CAST(((start_ms // 3600000 + 8) % 24 + 24) % 24 AS INTEGER), list(response_ms)
        FROM conn_log WHERE station_id IS NOT NULL AND response_ms IS NOT NULL GROUP BY 1, 2""").fetchall()
    values = {(s, h): v for s, h, v in rows}
    got = analytics.approx_response_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.station_id, r.hour)]
        assert r.n_responses == len(vals)
        assert _rank_ok(vals, r.p50_response, 0.5) and _rank_ok(vals, r.p90_response, 0.9)


def test_many_large_groups_stay_within_five_percent(spark):
    """2,000 station-hours of 20,000 subscribers each."""
    sessions = spark.range(40_000_000, numPartitions=16).selectExpr(
        "CAST(id % 2000 AS STRING) AS station_id", "CAST(id AS STRING) AS imsi", "1345478400000L AS start_ms"
    )
    got = sketches.approx_station_hour_users(sessions).selectExpr("min(n_users_approx)", "max(n_users_approx)", "count(*)").first()
    assert got[2] == 2000 and got[0] >= 19_000 and got[1] <= 21_000
