"""The failure-risk model beats the base rate on held-out connections."""

import math
import os

from pyspark.sql import functions as F

from cellscope.operators import risk
from cellscope.plans import analytics


def test_model_beats_base_rate_on_held_out_rows(spark, data_root):
    scored = analytics.failure_risk_model(spark, os.path.join(data_root, "sf0.01"))
    assert scored.where(F.col("p_failure").isNull()).count() == 0
    train_rate = scored.where(F.col("split") == "train").agg(F.avg("failed")).first()[0]
    test = scored.where(F.col("split") == "test")
    eps = 1e-12

    def log_loss(p):
        return F.avg(-(F.col("failed") * F.log(p + eps) + (1 - F.col("failed")) * F.log(1 - p + eps)))

    model_loss, base_loss, n = test.agg(
        log_loss(F.col("p_failure")), log_loss(F.lit(train_rate)), F.count(F.lit(1))
    ).first()
    assert n > 1000
    assert model_loss < base_loss
    assert math.isfinite(model_loss)


def test_a_log_without_failures_gives_the_overall_rate(spark, conn_rows):
    rows = [{"start_ms": 1345478400000 + i, "station_id": f"s{i % 3}", "imsi": str(i), "outcome": "success", "log_set": "SET0821"} for i in range(50)]
    got = risk.failure_risk(conn_rows(rows)).collect()
    assert len(got) == 50 and all(0 < r.p_failure < 0.05 for r in got)
    assert risk.failure_risk(conn_rows(rows).limit(0)).count() == 0


def test_delivered_again_stays_on_one_side(spark, conn_rows):
    rows = [
        {"start_ms": 1345478400000 + i, "station_id": "s", "imsi": str(i), "outcome": "success", "log_set": log_set}
        for i in range(200) for log_set in ("SET0820", "SET0821")
    ]
    sides = risk.labelled_connections(conn_rows(rows)).groupBy("imsi").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
