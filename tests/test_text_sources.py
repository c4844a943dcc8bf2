"""Round trips through tab-separated text, and file order taken at the scan."""

import os
import tempfile

from cellscope.operators import stations as st
from cellscope.sources import sinks, tables


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_station_summary_first_row_wins_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="kpi-text-")
    # A made-up export in two files; station A appears first in part-0 with 10 connections.
    _write(folder, "part-0.tsv", ["A\t0.9\t100\t0\t0.1\t0\t0\t10", "C\t1\t90\t0\t0\t0\t0\t30"])
    _write(folder, "part-1.tsv", ["B\t1\t80\t0\t0\t0\t0\t30", "A\t0.5\t70\t0\t0.5\t0\t0\t99"])
    kpi = tables.read_station_kpi_export(spark, folder)
    counts = {r.station_id: r.n_conn for r in st.first_per_station(kpi, order_by="file_order").collect()}
    assert counts == {"A": 10, "B": 30, "C": 30}


def test_hourly_summary_last_row_wins_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="hour-kpi-text-")
    _write(folder, "part-0.tsv", ["B\t0\t0.5\t1\t0\t0\t0.5\t0\t9", "B\t1\t0.9\t1\t0\t0\t0.1\t0\t5",
                                  "B\t0\t0.7\t1\t0\t0\t0.3\t0\t20"])
    hour_kpi = tables.read_station_hour_kpi_export(spark, folder)
    last = {(r.station_id, r.hour): r.n_conn for r in st.last_per_station_hour(hour_kpi, "file_order").collect()}
    assert last == {("B", 0): 20, ("B", 1): 5}


def test_weighted_edges_round_trip_keeps_empty_weight(spark):
    edges = spark.createDataFrame(
        [(" 7410", "7411", 0.0, 3, None), ("7411", "7410", 1.234567, 2, 2 / 1.234567 / 1000)],
        "src string, dst string, distance_km double, n_hops long, weight double",
    )
    target = os.path.join(tempfile.mkdtemp(prefix="edges-"), "out")
    sinks.write_weighted_edges(edges, target)
    raw = sorted(r.value for r in spark.read.text(target).collect())
    assert raw[0].startswith(" 7410\t7411\t0.0\t3\t") and raw[0].endswith("\t")
    back = sorted(map(tuple, sinks.read_weighted_edges(spark, target).collect()), key=repr)
    assert back == sorted(map(tuple, edges.collect()), key=repr)


def test_hourly_text_round_trip(spark):
    import datetime

    hourly = spark.createDataFrame([("A", datetime.date(2012, 8, 21), 3, 12)], "station_id string, day date, hour int, user_slots long")
    target = os.path.join(tempfile.mkdtemp(prefix="hourly-"), "out")
    sinks.write_hourly_load(hourly, target)
    assert spark.read.text(target).first().value == "A\t2012-08-21\t03\t12"
    back = tables.read_hourly_load_export(spark, target).drop("file_order").collect()
    assert [tuple(r) for r in back] == [("A", datetime.date(2012, 8, 21), 3, 12)]
