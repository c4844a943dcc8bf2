"""Comparison of a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("conn_log", "conn_archive", "raw_lines", "station_kpi", "station_hour_kpi", "load_history")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, (datetime.date, datetime.datetime, str)):
        return ("s", str(v))
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return ("m", tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr)))
    if isinstance(v, (list, tuple)):
        return ("t", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalized(rows) -> list:
    out = []
    for r in rows:
        out.append(tuple(_norm(v) for v in (list(r) if not hasattr(r, '__fields__') else [r[i] for i in range(len(r))])))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = normalized(spark_df.collect())
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if got != want:
        sg, sw = set(got), set(want)
        raise AssertionError(
            f"only in Spark: {sorted(sg - sw, key=repr)[:3]}; only in SQL: {sorted(sw - sg, key=repr)[:3]}"
        )
