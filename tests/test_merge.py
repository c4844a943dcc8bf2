"""The merged hourly history equals its SQL statement."""

import os

import pytest

from cellscope.plans import jobs
from oracle import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merge_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(jobs.hourly_load_merge(spark, folder), duck(folder), jobs.HOURLY_LOAD_MERGE_SQL)
