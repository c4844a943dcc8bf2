"""End-to-end jobs that write their results, and queries that return what they wrote.

Every job writes one run into a new generation folder under its own folder
in the shared directory (``workspace.job_dir``).  Spark's commit protocol
marks a finished generation with ``_SUCCESS``; readers take the newest
finished one.  A rerun after a stop therefore replaces the result without
deleting anything and without a reader ever seeing doubled or partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope import schemas
from cellscope.operators import concurrency as cc
from cellscope.operators import mobility as mob
from cellscope.operators import trips
from cellscope.operators.quality import distinct_sessions as collapse_records
from cellscope.plans import concurrency as pc
from cellscope.plans import mobility as pm
from cellscope.plans._inputs import conn_log, load_history, raw_lines
from cellscope.plans.concurrency import HOURLY_LOAD_SQL
from cellscope.plans.mobility import DISTINCT_SIGHTINGS_SQL, EDGE_TRAFFIC_SQL, EDGE_WEIGHTS_SQL
from cellscope.plans.rawlog import READ_SESSIONS_SQL
from cellscope.sources import rawlog, sinks, workspace

_PARSED_SQL = f"SELECT *, 'SET0822' AS log_set FROM ({READ_SESSIONS_SQL})"

CONCURRENCY_JOB_SQL = HOURLY_LOAD_SQL.replace(
    "FROM conn_log", f"FROM ({_PARSED_SQL} WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL)"
)

MOBILITY_JOB_SQL = EDGE_WEIGHTS_SQL.replace("FROM conn_log", f"FROM ({_PARSED_SQL} WHERE start_ms IS NOT NULL)")

WRITE_HOURLY_LOAD_SQL = f"""
SELECT concat_ws(chr(9), station_id, strftime(day, '%Y-%m-%d'), lpad(CAST(hour AS VARCHAR), 2, '0'),
                 CAST(user_slots AS VARCHAR)) AS line
FROM ({HOURLY_LOAD_SQL})
"""

WRITE_WEIGHTED_EDGES_SQL = EDGE_WEIGHTS_SQL

WRITE_EDGE_TRAFFIC_SQL = EDGE_TRAFFIC_SQL

WRITE_REGION_SESSIONS_SQL = """
SELECT station_id, imsi, CAST(start_ms / 1000 AS DECIMAL(13,3)) AS start_s, CAST(end_ms / 1000 AS DECIMAL(13,3)) AS end_s
FROM conn_log
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lat BETWEEN 30.3012 AND 30.3202 AND lon BETWEEN 120.0882 AND 120.0985
  AND station_id IS NOT NULL AND imsi IS NOT NULL AND start_ms IS NOT NULL AND end_ms IS NOT NULL
"""

DISTINCT_SESSIONS_SQL = """
SELECT start_ms, end_ms, station_id, imsi, lon, lat, outcome, retransmitted, response_ms, min(log_set) AS log_set
FROM conn_log GROUP BY ALL
"""

INGEST_LOG_SET_SQL = rf"""
SELECT * FROM conn_log
UNION ALL
SELECT start_ms, end_ms, station_id, imsi, lon, lat, NULL::VARCHAR AS outcome, NULL::BOOLEAN AS retransmitted,
       NULL::INTEGER AS response_ms, 'SET0822' AS log_set
FROM ({READ_SESSIONS_SQL}) s JOIN raw_lines r USING (path, line_no)
WHERE len(string_split(regexp_replace(r.line, '^\s+|\s+$', '', 'g'), chr(9))) >= 27 AND s.start_ms IS NOT NULL
"""

HOURLY_LOAD_MERGE_SQL = f"""
WITH new AS ({HOURLY_LOAD_SQL}),
     old AS (SELECT station_id, day, hour, arg_min(user_slots, line_no) AS user_slots FROM load_history GROUP BY ALL)
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE day NOT IN (
  SELECT make_date(2012, CAST(substr(log_set, 4, 2) AS INTEGER), CAST(substr(log_set, 6, 2) AS INTEGER)) FROM conn_log)
AND NOT EXISTS
  (SELECT 1 FROM new WHERE new.station_id = old.station_id AND new.day = old.day AND new.hour = old.hour)
"""

#: Visits numbered along each subscriber's whole path.
TRIP_MATRIX_SQL = f"""
WITH seen AS (
  SELECT *, CASE WHEN lag(station_id) OVER w = station_id THEN 0 ELSE 1 END AS begins
  FROM ({DISTINCT_SIGHTINGS_SQL}) WINDOW w AS (PARTITION BY imsi ORDER BY start_ms, station_id, lon, lat)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY imsi ORDER BY start_ms, station_id, lon, lat ROWS UNBOUNDED PRECEDING) AS visit FROM seen),
stops AS (
  SELECT imsi, station_id, min(start_ms) AS first_ms, max(start_ms) AS last_ms FROM numbered
  GROUP BY imsi, station_id, visit HAVING max(start_ms) - min(start_ms) >= 900000),
trips AS (
  SELECT imsi, station_id AS origin, last_ms, lead(station_id) OVER w AS destination, lead(first_ms) OVER w - last_ms AS trip_ms
  FROM stops WINDOW w AS (PARTITION BY imsi ORDER BY first_ms))
SELECT origin, destination,
       CAST(hour((TIMESTAMP '1970-01-01' + to_milliseconds(last_ms)) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai') AS INTEGER) AS hour,
       count(*) AS n_trips, count(DISTINCT imsi) AS n_users, avg(trip_ms) AS mean_trip_ms
FROM trips WHERE destination <> origin AND trip_ms <= 14400000 GROUP BY ALL
"""

CONCURRENCY_FIELDS = rawlog.SESSION_FIELDS
_ROW_SCHEMA = T.StructType([f for f in schemas.CONN_LOG.fields if f.name != "log_set"])
MOBILITY_FIELDS = ["start_ms", "station_id", "imsi", "lon", "lat"]


def _complete(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# ---------------------------------------------------------------------------
# Jobs over raw log lines


def concurrency_from_lines(lines: DataFrame, max_duration_ms: int | None = None) -> DataFrame:
    """Hourly site-box load from raw log lines; lines missing any of the six fields are skipped.

    So are lines whose times have no calendar day.  With ``max_duration_ms`` a
    longer session, most likely a corrupt end time, fails the job.
    """
    sessions = _complete(rawlog.parse_sessions(lines), CONCURRENCY_FIELDS)
    return cc.hourly_load_of_sessions(cc.region_sessions(sessions, schemas.SITE_BOX), max_duration_ms=max_duration_ms)


def mobility_from_lines(lines: DataFrame) -> DataFrame:
    """Weighted city-box movement graph from raw log lines (the end time is not needed)."""
    sightings = mob.region_sightings(_complete(rawlog.parse_sessions(lines), MOBILITY_FIELDS), schemas.CITY_BOX)
    hops = mob.station_hops(mob.distinct_sightings(sightings))
    return mob.edge_weights(mob.edge_traffic(mob.hop_distances(hops)))


def run_concurrency_job(spark: SparkSession, lines: DataFrame, out_base: str) -> str:
    """Write the hourly load as ``station, yyyy-MM-dd, HH, user_slots`` lines; returns the generation folder."""
    target = workspace.new_generation(out_base)
    sinks.write_hourly_load(concurrency_from_lines(lines), target)
    return target


def run_mobility_job(spark: SparkSession, lines: DataFrame, out_base: str) -> str:
    """Write the weighted edges as five tab-separated fields; returns the generation folder."""
    target = workspace.new_generation(out_base)
    sinks.write_weighted_edges(mobility_from_lines(lines), target)
    return target


def concurrency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the concurrency job on ``raw_lines`` and read its output back."""
    target = run_concurrency_job(spark, raw_lines(spark, data_dir), workspace.job_dir(spark, "concurrency_job", source=data_dir))
    return sinks.read_hourly_load_text(spark, target)


def mobility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mobility job on ``raw_lines`` and read its output back."""
    target = run_mobility_job(spark, raw_lines(spark, data_dir), workspace.job_dir(spark, "mobility_job", source=data_dir))
    return sinks.read_weighted_edges(spark, target)


# ---------------------------------------------------------------------------
# Writers of the conn_log results


def write_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site-box hourly load as text lines and return the lines."""
    target = workspace.new_generation(workspace.job_dir(spark, "hourly_load_text", source=data_dir))
    sinks.write_hourly_load(pc.hourly_load(spark, data_dir), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def write_weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted edges as five-field text and read them back."""
    target = workspace.new_generation(workspace.job_dir(spark, "weighted_edges", source=data_dir))
    sinks.write_weighted_edges(pm.edge_weights(spark, data_dir), target)
    return sinks.read_weighted_edges(spark, target)


def write_edge_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unweighted edges as four-field text and read them back."""
    target = workspace.new_generation(workspace.job_dir(spark, "edge_traffic", source=data_dir))
    sinks.write_edge_traffic(pm.edge_traffic(spark, data_dir), target)
    return sinks.read_edge_traffic(spark, target)


def write_region_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site-box extract (station, subscriber, start and end seconds) and read it back."""
    extract = cc.region_sessions(conn_log(spark, data_dir), schemas.SITE_BOX)
    extract = _complete(extract, ["station_id", "imsi", "start_ms", "end_ms"])
    target = workspace.new_generation(workspace.job_dir(spark, "region_sessions", source=data_dir))
    sinks.write_region_sessions(extract, target)
    return sinks.read_region_sessions(spark, target)


def distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with repeats and re-deliveries collapsed, and read the cleaned table back."""
    target = workspace.new_generation(workspace.job_dir(spark, "distinct_sessions", source=data_dir))
    collapse_records(conn_log(spark, data_dir)).write.parquet(target)
    return spark.read.schema(schemas.CONN_LOG).parquet(target)


# ---------------------------------------------------------------------------
# Loading a raw log set into the typed session table


def sessions_table_dir(spark: SparkSession, data_dir: str) -> str:
    """The typed session table that log sets are loaded into, beside the tables of ``data_dir``."""
    return workspace.job_dir(spark, "sessions", source=data_dir)


def load_log_set(spark: SparkSession, lines: DataFrame, log_set: str, table_dir: str) -> str:
    """Load one raw log set as typed rows; unusable lines go to a quarantine beside it.

    Both land in a new generation of the set, so loading the same set again
    replaces it instead of adding to it.  Returns the generation folder.
    """
    gen = workspace.new_generation(f"{table_dir}/log_set={log_set}")
    rawlog.quarantined_lines(lines).write.parquet(f"{gen}/quarantine")
    rawlog.typed_log_rows(lines, log_set).drop("log_set").write.parquet(f"{gen}/rows")
    # The generation counts as complete only when both parts are written.
    workspace.mark_complete(spark, gen)
    return gen


def loaded_log_sets(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete generation of every log set in the typed table, or None when empty."""
    if not workspace.exists(spark, table_dir):
        return None
    frames = []
    for log_set in workspace.subfolders(spark, table_dir, "log_set="):
        gen = workspace.latest_generation(spark, f"{table_dir}/log_set={log_set}", marker="_COMPLETE")
        if gen is None:
            continue
        rows = spark.read.schema(_ROW_SCHEMA).parquet(f"{gen}/rows")
        frames.append(rows.withColumn("log_set", F.lit(log_set)))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_log_set(spark: SparkSession, data_dir: str, log_set: str = "SET0822") -> DataFrame:
    """Load raw log set SET0822 beside ``conn_log`` and return the typed table after the load."""
    table_dir = sessions_table_dir(spark, data_dir)
    load_log_set(spark, raw_lines(spark, data_dir), log_set, table_dir)
    loaded = loaded_log_sets(spark, table_dir)
    base = conn_log(spark, data_dir)
    if loaded is None:
        return base
    # A set loaded here replaces any rows of the same set in the base table.
    sets = loaded.select("log_set").distinct()
    return base.join(F.broadcast(sets), "log_set", "left_anti").select(*schemas.CONN_LOG_COLUMNS).unionByName(
        loaded.select(*schemas.CONN_LOG_COLUMNS)
    )


# ---------------------------------------------------------------------------
# Upsert of hourly load into the history of earlier results

KEY = ["station_id", "day", "hour"]


def merge_hourly(new: DataFrame, history: DataFrame) -> DataFrame:
    """All new rows, plus history rows whose (station, day, hour) has no new row.

    History may repeat a key; its first row by ``line_no`` counts.
    """
    if "line_no" in history.columns:
        history = history.groupBy(*KEY).agg(F.min_by("user_slots", "line_no").alias("user_slots"))
    kept = history.join(new.select(*KEY), KEY, "left_anti")
    return new.select(*KEY, "user_slots").unionByName(kept.select(*KEY, "user_slots"))


def hourly_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the site-box hourly load of ``conn_log`` into the history and return the merged table.

    The log covers in full the days that name its log sets, so no earlier row
    of those days stays, even for an hour without presence now.  The merged
    table is written as a new generation; the next merge starts from it, so
    merging the same results again gives the same table, and rows added to
    ``load_history`` after the first merge don't enter.
    """
    base = workspace.job_dir(spark, "hourly_load_history", source=data_dir)
    previous = workspace.latest_generation(spark, base)
    history = (
        spark.read.schema(schemas.HOURLY).parquet(previous) if previous else load_history(spark, data_dir)
    )
    month, day = (F.substring("log_set", at, 2).try_cast("int") for at in (4, 6))
    covered = conn_log(spark, data_dir).select("log_set").distinct().select(F.make_date(F.lit(2012), month, day).alias("day"))
    merged = merge_hourly(pc.hourly_load(spark, data_dir), history.join(covered, "day", "left_anti"))
    target = workspace.new_generation(base)
    merged.write.parquet(target)
    return spark.read.schema(schemas.HOURLY).parquet(target)


def trip_matrix(spark: SparkSession, data_dir: str, min_stop_ms: int = 900_000, max_trip_ms: int = 14_400_000) -> DataFrame:
    """Write how many trips lead from where subscribers stop to where they stop next, per hour; returns what was written."""
    target = workspace.new_generation(workspace.job_dir(spark, "trip_matrix", source=data_dir))
    stopped = trips.stops(pm.distinct_sightings(spark, data_dir, bucket_ms=mob.DEFAULT_BUCKET_MS), min_stop_ms)
    sinks.write_trip_matrix(trips.trip_matrix(trips.trips(stopped, max_trip_ms)), target)
    return sinks.read_trip_matrix(spark, target)
