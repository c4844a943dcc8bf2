"""Every query that has a plain-SQL statement of its result agrees with it on the small tables and the odd ones."""

import os

import pytest

from cellscope.plans import concurrency, mobility, records, stations
from oracle import assert_same, duck


def _pairs():
    for module in (concurrency, mobility, records, stations):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[: -len("_SQL")].lower()
                if hasattr(module, fn):
                    yield pytest.param(module, fn, name, id=f"{module.__name__.rsplit('.', 1)[1]}.{fn}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,fn,sql", list(_pairs()))
def test_query_matches_sql(spark, data_root, folder, module, fn, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(module, fn)(spark, data_dir), duck(data_dir), getattr(module, sql))
