"""Failure-risk model: the chance that a connection fails, from its station, hour and load.

A connection fails when its outcome is anything but ``success``.  Features:

* the station's smoothed failure rate, learned from the training rows only
  (a target encoding, so millions of stations cost one column, not one
  column per station);
* the local hour of day, one-hot;
* the load: log(1 + connections at the station in the same local hour).

Connections of one station, day and hour share all features.  So the model is
fitted on at most two rows for each station-hour and part of the split, one per
outcome, weighted by their number, and each station-hour is scored once and
joined back to its connections.

Records are split into training and held-out parts by a hash of everything
but the log set, so a record that was delivered twice is on one side only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.timecols import local_wallclock
from cellscope.operators.quality import RECORD_COLUMNS
from cellscope.sources.workspace import checkpointed

PRIOR_WEIGHT = 20.0


HOUR = ["station_id", "day", "hour"]


def labelled_connections(sessions: DataFrame, tz: str = schemas.DEFAULT_TZ, holdout_share: float = 0.2) -> DataFrame:
    """Connections with their local day and hour, whether they failed, and their part of the split."""
    local = local_wallclock("start_ms", tz)
    bucket = F.pmod(F.xxhash64(*RECORD_COLUMNS), F.lit(1000))
    return sessions.where(F.col("station_id").isNotNull() & F.col("outcome").isNotNull()).select(
        "station_id",
        "imsi",
        "start_ms",
        local.cast("date").alias("day"),
        F.hour(local).cast("int").alias("hour"),
        (F.col("outcome") != F.lit("success")).cast("double").alias("failed"),
        F.when(bucket < F.lit(int(holdout_share * 1000)), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def _score_hours(hours: DataFrame) -> DataFrame:
    """``p_failure`` of each station-hour, from counts ``n, failures`` of its training connections."""
    total, failures = hours.agg(F.sum("n"), F.sum("failures")).first()
    # Half a connection of each outcome keeps the rate off 0 and 1 in a log with one outcome.
    overall = ((failures or 0) + 0.5) / ((total or 0) + 1)
    if not failures or failures == total:
        return hours.withColumn("p_failure", F.lit(overall))
    station = Window.partitionBy("station_id")
    rate = (F.sum("failures").over(station) + PRIOR_WEIGHT * overall) / (F.sum("n").over(station) + PRIOR_WEIGHT)
    encoded = checkpointed(hours.withColumn("station_logit", F.log(rate / (1 - rate))).withColumn("log_load", F.log1p("load")))
    outcomes = F.array(
        F.struct(F.lit(1.0).alias("failed"), F.col("failures").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("failed"), (F.col("n") - F.col("failures")).cast("double").alias("weight")),
    )
    training = encoded.select("*", F.inline(outcomes)).where("weight > 0")
    model = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour"], outputCols=["hour_vec"], dropLast=True, handleInvalid="keep"),
            VectorAssembler(inputCols=["station_logit", "hour_vec", "log_load"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="failed", weightCol="weight", maxIter=50, regParam=1e-4),
        ]
    ).fit(training)
    return model.transform(encoded).withColumn("p_failure", vector_to_array("probability")[1])


def failure_risk(sessions: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Every connection with its predicted failure probability ``p_failure``.

    Columns: station_id, imsi, start_ms, day, hour, load, failed, split, p_failure.
    A log in which all or no connections fail gives all of them the overall rate.
    """
    rows = labelled_connections(sessions, tz)
    train = F.col("split") == F.lit("train")
    hours = checkpointed(
        rows.groupBy(*HOUR).agg(
            F.count(F.lit(1)).alias("load"),
            F.count_if(train).alias("n"),
            F.coalesce(F.sum(F.when(train, F.col("failed"))), F.lit(0.0)).alias("failures"),
        )
    )
    scored = _score_hours(hours).select(*HOUR, "load", "p_failure")
    return rows.join(scored, HOUR).select(*HOUR[:1], "imsi", "start_ms", "day", "hour", "load", "failed", "split", "p_failure")
