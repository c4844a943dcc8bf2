"""Hand-derived ranking and curve cases: first row wins, last row wins, ties, missing ranks."""

import datetime

from cellscope import schemas
from cellscope.operators import stations as st

DAY = datetime.date(2012, 8, 19)


def _kpi(spark, rows):
    full = [(s, DAY, *([None] * 6), n, i + 1) for i, (s, n) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.STATION_KPI)


def _hour_kpi(spark, rows):
    full = [(s, DAY, h, rate, *([None] * 5), n, i + 1) for i, (s, h, rate, n) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.STATION_HOUR_KPI)


def test_ranking_first_row_wins_and_ties_by_station(spark):
    kpi = _kpi(spark, [("A", 10), ("C", 30), ("B", 30), ("A", 99)])
    ranked = [(r.station_id, r.n_conn, r.station_rank) for r in st.rank_stations(kpi).orderBy("station_rank").collect()]
    assert ranked == [("B", 30, 1), ("C", 30, 2), ("A", 10, 3)]
    counts = st.first_per_station(kpi)
    assert [tuple(r) for r in st.top_stations(counts, 2).collect()] == [("B", 30, 1), ("C", 30, 2)]
    assert [tuple(r) for r in st.busiest_station(counts).collect()] == [("B", 30)]
    assert [tuple(r) for r in st.nth_station(counts, 3).collect()] == [("A", 10)]
    assert st.nth_station(counts, 4).count() == 0


def test_global_rank_is_a_dense_total_order(spark):
    from pyspark.sql import functions as F

    from cellscope.operators.ordering import global_rank

    df = spark.range(5000).select(
        F.format_string("s%05d", (F.col("id") * 7919) % 5000).alias("station_id"), (F.col("id") % 13).alias("n_conn")
    )
    got = global_rank(df.repartition(7), [F.desc("n_conn"), F.asc("station_id")], "r").orderBy("r").collect()
    assert [r.r for r in got] == list(range(1, 5001))
    keys = [(-r.n_conn, r.station_id) for r in got]
    assert keys == sorted(keys)


def test_curve_last_row_per_hour(spark):
    hour_kpi = _hour_kpi(spark, [("B", 0, 0.5, 9), ("B", 1, 0.9, 5), ("B", 2, 0.8, 5), ("B", 0, 0.7, 20), ("A", 0, 1.0, 10)])
    curve = st.load_success_curve(st.last_per_station_hour(hour_kpi))
    b = [(r.point, r.n_conn, r.success_rate) for r in curve.where("station_id = 'B'").orderBy("point").collect()]
    assert b == [(1, 5, 0.8), (2, 5, 0.9), (3, 20, 0.7)]


def test_report_for_rank_with_no_hours_is_empty(spark):
    kpi = _kpi(spark, [("A", 10), ("C", 30), ("B", 30), ("A", 99)])
    hour_kpi = _hour_kpi(spark, [("B", 0, 0.5, 9), ("B", 1, 0.9, 5), ("B", 2, 0.8, 5), ("B", 0, 0.7, 20), ("A", 0, 1.0, 10)])
    profile = st.ranked_station_profile(hour_kpi, kpi, rank=1)
    assert sorted(r.hour for r in profile.collect()) == [0, 1, 2]
    assert st.ranked_station_profile(hour_kpi, kpi, rank=2).count() == 0
    assert st.ranked_station_profile(hour_kpi, kpi, rank=4).count() == 0


def test_top_station_by_load_first_or_peak(spark):
    rows = [("A", DAY, 0, 1, 1), ("A", DAY, 1, 50, 2), ("B", DAY, 0, 7, 3)]
    hourly = spark.createDataFrame(rows, schemas.LOAD_HISTORY)
    assert [tuple(r) for r in st.top_station_by_load(hourly, "first").collect()] == [("B", 7)]
    assert [tuple(r) for r in st.top_station_by_load(hourly, "max").collect()] == [("A", 50)]


def test_outcome_shares_sum_to_one(conn_rows):
    rows = conn_rows([
        {"start_ms": 1, "station_id": "A", "outcome": o, "retransmitted": rt, "response_ms": resp, "log_set": "S"}
        for o, rt, resp in [("success", True, 10), ("tcp", None, None), ("server", False, 30), ("no_reason", True, 20)]
    ] + [{"start_ms": 1, "station_id": "A", "outcome": None, "log_set": "S"}])
    r = st.station_kpi(rows).first()
    assert r.n_conn == 4
    assert abs(r.success_rate + r.no_reason_rate + r.server_rate + r.tcp_rate - 1.0) < 1e-12
    assert r.retransmit_rate == 0.5 and r.avg_response == 20.0
