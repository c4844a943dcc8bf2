"""Plan checks: the main queries run inside the JVM and push their filters to the scan."""

import os

import pytest

from cellscope.plans import concurrency, mobility, stations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [concurrency.hourly_load, concurrency.slot_concurrency, mobility.edge_weights, mobility.station_hops,
     stations.station_kpi, stations.load_success_curve, stations.rank_stations],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plan(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_site_box_filter_reaches_the_scan(spark, data_root):
    plan = _plan(concurrency.hourly_load(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThanOrEqual(lat,30.3012)" in plan
    assert "ReadSchema: struct<start_ms:bigint,end_ms:bigint,station_id:string,imsi:string,lon:double,lat:double>" in plan


def test_pairing_window_is_partitioned(spark, data_root):
    plan = _plan(mobility.edge_weights(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan
