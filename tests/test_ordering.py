"""Global ranks of a million rows over many partitions."""

import pytest
from pyspark.sql import functions as F

from cellscope.operators.ordering import global_rank


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_are_right_whatever_is_reused(spark, reuse):
    old = {k: spark.conf.get(k) for k in ("spark.sql.exchange.reuse", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        n = 1_000_000
        rows = spark.range(n, numPartitions=16).select(((F.col("id") * 7919) % n).alias("key"), F.sha1(F.col("id").cast("string")).alias("extra"))
        ranked = global_rank(rows, [F.desc("key")])
        wrong = ranked.where(F.col("rank") != n - F.col("key")).count()
        assert wrong == 0 and ranked.count() == n
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
