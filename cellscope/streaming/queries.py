"""Streaming queries over ``conn_log`` and ``raw_lines`` arriving as files.

Each ``streaming_*`` function runs its stream until every file present has
been processed (``availableNow``) and returns the maintained result as a
batch DataFrame.  Calling it again after more files arrived, or after a
stop, resumes from the checkpoint: records already counted are not counted
again and none is lost.  The state and outputs live under the shared folder,
keyed by the source folder, so different sources never share a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope import schemas
from cellscope.operators import concurrency as cc
from cellscope.operators import mobility as mob
from cellscope.operators import stations as st
from cellscope.operators.spreading import tasks_for
from cellscope.plans.rawlog import READ_SESSIONS_SQL
from cellscope.sources import rawlog, workspace
from cellscope.streaming import changelog
from cellscope.streaming.sources import conn_log_stream, raw_lines_stream

# The rows streaming_ingest ends with, stated over a view named raw_lines.
STREAMING_INGEST_SQL = rf"""
SELECT start_ms, end_ms, station_id, imsi, lon, lat, NULL::VARCHAR AS outcome, NULL::BOOLEAN AS retransmitted,
       NULL::INTEGER AS response_ms, 'SET0822' AS log_set
FROM ({READ_SESSIONS_SQL}) s JOIN raw_lines r USING (path, line_no)
WHERE len(string_split(regexp_replace(r.line, '^\s+|\s+$', '', 'g'), chr(9))) >= 27 AND s.start_ms IS NOT NULL
"""

# Sightings are spread over this many hash groups of imsi in the sightings
# log; a micro-batch re-reads only the groups of subscribers it touches.
SIGHTING_GROUPS = 256


def stream_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return workspace.job_dir(spark, f"streams/{name}", source=data_dir)


def _run_update(stream: DataFrame, base: str, key: list[str]) -> None:
    schema = stream.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changelog.write_batch(session, f"{base}/changes", batch_id, {"rows": batch})
        changelog.compact_if_due(
            session, f"{base}/changes", batch_id, {"rows": (schema, lambda df: changelog.latest_per_key(df, key))}
        )

    changelog.run_to_end(
        lambda: stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def _read_update(spark: SparkSession, base: str, stream: DataFrame, key: list[str]) -> DataFrame:
    return changelog.latest_per_key(changelog.read_part(spark, f"{base}/changes", "rows", stream.schema), key)


def _merged_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    of_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None,
) -> DataFrame:
    """Summaries of all records so far, where merging summaries gives the same in any order and grouping.

    Each batch stores the summary of its own records and reads no earlier
    ones.  So nothing waits in memory for late records, however late they
    come, and a batch costs the same at any age of the stream.
    """
    base = stream_dir(spark, name, data_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changelog.write_batch(session, f"{base}/changes", batch_id, {"rows": of_batch(batch).select(*schema.fieldNames())})
        changelog.compact_if_due(session, f"{base}/changes", batch_id, {"rows": (schema, merge)})

    changelog.run_to_end(
        lambda: conn_log_stream(spark, data_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    return merge(changelog.read_part(spark, f"{base}/changes", "rows", schema))


# ---------------------------------------------------------------------------
# Slot concurrency and hourly load

# The slots of a quarter hour in which a subscriber was at a station, as the bits of two words.
PRESENCE = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("imsi", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ("quarter", "w0", "w1", "lo", "hi")]
)


def _presence(sessions: DataFrame) -> DataFrame:
    return cc.presence_masks(sessions, spread=True)


def _merged_presence(masks: DataFrame) -> DataFrame:
    return cc.merged_masks(masks, tasks=tasks_for(masks))


def streaming_slot_concurrency(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously maintained distinct subscribers per station and 10-second slot."""
    masks = _merged_stream(spark, data_dir, "slot_presence", PRESENCE, _presence, _merged_presence, max_files_per_trigger)
    return cc.slot_concurrency_of_masks(masks)


def streaming_hourly_load(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously maintained site-box hourly load; each station, subscriber and slot counts once however late it arrives."""

    def site_masks(sessions: DataFrame) -> DataFrame:
        return _presence(cc.region_sessions(sessions, schemas.SITE_BOX))

    masks = _merged_stream(spark, data_dir, "site_presence", PRESENCE, site_masks, _merged_presence, max_files_per_trigger)
    return cc.hourly_load_of_masks(masks)


# ---------------------------------------------------------------------------
# Station quality


def station_kpi_updates(sessions: DataFrame) -> DataFrame:
    """Per-station outcome shares, mean response and connections, every record counted once."""
    return st.station_kpi(sessions)


def streaming_station_kpi(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously maintained per-station outcome shares, mean response and connection count."""
    base = stream_dir(spark, "station_kpi", data_dir)
    stream = station_kpi_updates(conn_log_stream(spark, data_dir, max_files_per_trigger))
    _run_update(stream, base, ["station_id"])
    return _read_update(spark, base, stream, ["station_id"])


# ---------------------------------------------------------------------------
# Movement graph


def _point():
    return F.struct("start_ms", "station_id", "lon", "lat")


def edge_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change in hops per edge when sightings ``new`` join the distinct sightings ``old``.

    Only hops between a subscriber's sighting just before its earliest new
    sighting and the one just after its latest can change, so both sides are
    paired inside that window alone: a late sighting replaces the hop it
    splits by two.
    """
    span = new.groupBy("imsi").agg(F.min(_point()).alias("_lo"), F.max(_point()).alias("_hi"))
    touched = old.join(span, "imsi")
    p = _point()
    bounds = touched.groupBy("imsi").agg(
        F.max(F.when(p < F.col("_lo"), p)).alias("_pred"), F.min(F.when(p > F.col("_hi"), p)).alias("_succ")
    )
    window_old = (
        touched.join(bounds, "imsi")
        .where(
            (F.col("_pred").isNull() | (p >= F.col("_pred"))) & (F.col("_succ").isNull() | (p <= F.col("_succ")))
        )
        .select(*mob.SIGHTING_COLUMNS)
    )
    # Hops after the batch count 1 and those before it -1; one pairing finds both.
    before = window_old.withColumn("n", F.explode(F.array(F.lit(1), F.lit(-1))))
    signed = before.unionByName(new.select(*mob.SIGHTING_COLUMNS, F.lit(1).alias("n")))
    hops = mob.hop_distances(mob.station_hops(signed, keep=("n",)))
    return hops.groupBy("src", "dst", "distance_km").agg(F.sum("n").alias("n_hops")).where(F.col("n_hops") != F.lit(0))


delta_struct = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("n_hops", T.LongType()),
    ]
)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    """Net hop count per edge from hop-count changes; edges netting to zero are dropped."""
    return (
        deltas.groupBy("src", "dst", "distance_km")
        .agg(F.sum("n_hops").cast("long").alias("n_hops"))
        .where(F.col("n_hops") != F.lit(0))
    )


def streaming_edge_traffic(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously maintained weighted movement graph; late sightings re-pair the hops they fall between.

    The state is the log of distinct sightings, grouped by a hash of imsi;
    each micro-batch reads only the groups it touches, computes the change
    of each edge's hop count and appends it, and the graph is the sum of the
    changes.
    """
    base = stream_dir(spark, "edge_traffic", data_dir)
    group = F.pmod(F.xxhash64("imsi"), F.lit(SIGHTING_GROUPS)).cast("int")
    sightings = (
        mob.region_sightings(conn_log_stream(spark, data_dir, max_files_per_trigger), schemas.CITY_BOX)
        .dropDuplicates(mob.SIGHTING_COLUMNS)
        .withColumn("grp", group)
    )
    log_schema = sightings.schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.persist()
        groups = [r.grp for r in new.select("grp").distinct().collect()]
        old = changelog.read_part(session, f"{base}/changes", "sightings", log_schema, below=batch_id)
        old = old.where(F.col("grp").isin(groups)).drop("batch_id")
        deltas = edge_deltas(old, new)
        changelog.write_batch(
            session,
            f"{base}/changes",
            batch_id,
            {"sightings": new.sortWithinPartitions("grp", "imsi"), "deltas": deltas},
        )
        new.unpersist()
        changelog.compact_if_due(
            session,
            f"{base}/changes",
            batch_id,
            {
                "sightings": (log_schema, lambda df: df.sortWithinPartitions("grp", "imsi")),
                "deltas": (delta_struct, _sum_deltas),
            },
        )

    changelog.run_to_end(
        lambda: sightings.writeStream.outputMode("append")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    deltas = changelog.read_part(spark, f"{base}/changes", "deltas", delta_struct)
    return mob.edge_weights(_sum_deltas(deltas).where(F.col("n_hops") > F.lit(0)))


# ---------------------------------------------------------------------------
# Stays

STAY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("imsi", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
    ]
)


def streaming_stays(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously maintained unbroken stays of each subscriber at each station; late sessions join the stays they bridge."""
    return _merged_stream(spark, data_dir, "merged_stays", STAY, cc.stays, cc.stays, max_files_per_trigger)


# ---------------------------------------------------------------------------
# Ingest of raw lines


def streaming_ingest(
    spark: SparkSession, data_dir: str, log_set: str = "SET0822", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuously parse arriving raw lines into typed session rows; unusable lines go to a quarantine.

    Both outputs are file sinks, whose commit log makes every line land
    exactly once across restarts.
    """
    base = stream_dir(spark, "ingest", data_dir)
    lines = raw_lines_stream(spark, data_dir, max_files_per_trigger)
    for name, frame in (
        ("sessions", rawlog.typed_log_rows(lines, log_set)),
        ("quarantine", rawlog.quarantined_lines(lines)),
    ):
        changelog.run_to_end(
            lambda frame=frame, name=name: frame.writeStream.format("parquet")
            .option("checkpointLocation", f"{base}/checkpoint-{name}")
            .option("path", f"{base}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    return spark.read.schema(schemas.CONN_LOG).parquet(f"{base}/sessions")
