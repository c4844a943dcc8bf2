"""Results stay exact when one subscriber at one station holds a third of all rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellscope.operators import concurrency as cc
from cellscope.operators import mobility as mob

T0 = 1345478400000  # 2012-08-21 00:00 at UTC+8, epoch ms


def _skewed_log(spark):
    # Made-up log: 300 ordinary subscribers with 4 sessions each, one probe subscriber with
    # 600 sessions at the hub station over two days, and 200 exact copies of one probe row.
    ordinary = (
        spark.range(1200)
        .select(
            F.format_string("u%03d", F.col("id") % 300).alias("imsi"),
            F.format_string("st%02d", F.col("id") % 17).alias("station_id"),
            (F.lit(T0) + (F.col("id") * 7_919_000) % 172_800_000).alias("start_ms"),
        )
        .withColumn("end_ms", F.col("start_ms") + (F.col("start_ms") % 95_000))
    )
    probe = spark.range(600).select(
        F.lit("probe").alias("imsi"),
        F.when(F.col("id") % 5 == 0, F.lit("st03")).otherwise(F.lit("hub")).alias("station_id"),
        (F.lit(T0) + F.col("id") * 287_000).alias("start_ms"),
    ).withColumn("end_ms", F.col("start_ms") + 45_500)
    copies = probe.limit(1).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("_copy")
    rows = ordinary.unionByName(probe).unionByName(copies)
    position = F.when(F.col("station_id") == "hub", F.lit(120.09)).otherwise(
        F.lit(120.0882) + F.substring("station_id", 3, 2).cast("double") / 2000
    )
    return rows.select(
        "start_ms", "end_ms", "station_id", "imsi",
        position.alias("lon"), (F.lit(30.31) + F.col("start_ms") % 3 / 10000).alias("lat"),
        F.lit("success").alias("outcome"), F.lit(False).alias("retransmitted"),
        F.lit(100).alias("response_ms"), F.lit("SET0821").alias("log_set"),
    )


def test_hourly_load_exact_under_skew(spark):
    log = _skewed_log(spark)
    site = cc.region_sessions(log)
    by_masks = sorted(map(tuple, cc.hourly_load_of_sessions(site).collect()))
    by_slots = sorted(map(tuple, cc.hourly_load(cc.session_slots(site)).collect()))
    assert by_masks == by_slots and len(by_masks) > 40


def test_bucketed_pairing_equals_one_window_per_subscriber(spark):
    sightings = mob.distinct_sightings(mob.region_sightings(_skewed_log(spark)))
    got = sorted(map(tuple, mob.station_hops(sightings).collect()))
    w = Window.partitionBy("imsi").orderBy("start_ms", "station_id", "lon", "lat")
    plain = (
        sightings.select(
            "imsi",
            F.col("start_ms").alias("src_ms"), F.col("station_id").alias("src"),
            F.col("lon").alias("src_lon"), F.col("lat").alias("src_lat"),
            F.lead("start_ms").over(w).alias("dst_ms"), F.lead("station_id").over(w).alias("dst"),
            F.lead("lon").over(w).alias("dst_lon"), F.lead("lat").over(w).alias("dst_lat"),
        )
        .where(F.col("dst").isNotNull())
    )
    want = sorted(map(tuple, plain.collect()))
    assert got == want
    assert sum(1 for h in got if h[0] == "probe") == 599
