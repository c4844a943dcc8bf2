"""Concurrency queries over ``conn_log``: slots, presence and hourly load.

Site-box queries keep sessions inside ``SITE_BOX``; the slot and presence
queries cover all stations.  Each ``*_SQL`` constant states the same result
in plain SQL over a view named ``conn_log``: it steps through the sampled
seconds one by one, where the Spark plan expands whole slot ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.geo import in_box
from cellscope.operators import concurrency as cc
from cellscope.plans._inputs import conn_archive, conn_log

DEFAULT_MAX_SESSION_MS = 2 * 3_600_000

_USABLE = """station_id IS NOT NULL AND imsi IS NOT NULL AND end_ms IS NOT NULL AND end_ms >= start_ms"""
_IN_SITE = """lon IS NOT NULL AND lat IS NOT NULL
    AND lat BETWEEN 30.3012 AND 30.3202 AND lon BETWEEN 120.0882 AND 120.0985"""

_SITE_SESSIONS_SQL = f"SELECT * FROM conn_log WHERE {_USABLE} AND {_IN_SITE}"
_ALL_SESSIONS_SQL = f"SELECT * FROM conn_log WHERE {_USABLE}"

# One row per (session row, sampled second k), reduced to distinct slots of that row.
_ROW_SLOTS_SQL = """
  SELECT DISTINCT s.rid, s.log_set, s.station_id, s.imsi,
         CAST(floor((s.start_ms + k * 1000) / 10000) AS BIGINT) AS slot
  FROM (SELECT row_number() OVER () AS rid, * FROM ({sessions})) s,
       LATERAL (SELECT unnest(range(0, (s.end_ms - s.start_ms) // 1000 + 1)) AS k)
"""

_PRESENCE_SQL = "SELECT DISTINCT log_set, station_id, imsi, slot FROM (" + _ROW_SLOTS_SQL + ")"


def _local(ms: str) -> str:
    return f"((TIMESTAMP '1970-01-01' + to_milliseconds({ms})) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Shanghai')"


_SLOT_LOCAL = _local("slot * 10000")

HOURLY_LOAD_SQL = f"""
SELECT station_id, CAST({_SLOT_LOCAL} AS DATE) AS day, CAST(hour({_SLOT_LOCAL}) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS user_slots
FROM (SELECT DISTINCT station_id, imsi, slot FROM ({_PRESENCE_SQL.format(sessions=_SITE_SESSIONS_SQL)}))
GROUP BY ALL
"""

HOURLY_LOAD_BY_DAY_OF_WEEK_SQL = f"""
WITH covered AS (SELECT DISTINCT CAST(strptime('2012' || substr(log_set, 4), '%Y%m%d') AS DATE) AS day FROM conn_archive),
     days AS (SELECT isodow(day) AS weekday, count(*) AS n_days FROM covered GROUP BY ALL)
SELECT station_id, CAST(weekday AS INTEGER) AS weekday, hour, n_days, sum(user_slots) / n_days AS mean_user_slots
FROM ({HOURLY_LOAD_SQL.replace("conn_log", "conn_archive")}) JOIN covered USING (day) JOIN days ON weekday = isodow(day)
GROUP BY station_id, weekday, hour, n_days
"""

STATION_DWELL_TIME_SQL = f"""
WITH starts AS (SELECT *, max(end_ms) OVER (PARTITION BY station_id, imsi ORDER BY start_ms, end_ms
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
                FROM ({_ALL_SESSIONS_SQL})),
     numbered AS (SELECT *, sum(CASE WHEN start_ms <= before THEN 0 ELSE 1 END)
                              OVER (PARTITION BY station_id, imsi ORDER BY start_ms, end_ms ROWS UNBOUNDED PRECEDING) AS stay
                  FROM starts),
     stays AS (SELECT station_id, imsi, min(start_ms) AS start_ms, max(end_ms) AS end_ms FROM numbered GROUP BY station_id, imsi, stay)
SELECT station_id, CAST(hour({_local("start_ms")}) AS INTEGER) AS hour, count(*) AS n_stays, avg(end_ms - start_ms) AS mean_stay_ms
FROM stays GROUP BY ALL
"""

HOURLY_LOAD_PER_LOG_SET_SQL = f"""
SELECT log_set, station_id, CAST({_SLOT_LOCAL} AS DATE) AS day, CAST(hour({_SLOT_LOCAL}) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS user_slots
FROM ({_PRESENCE_SQL.format(sessions=_SITE_SESSIONS_SQL)})
GROUP BY ALL
"""

HOURLY_LOAD_OVERLAP_SQL = f"""
SELECT station_id, CAST({_SLOT_LOCAL} AS DATE) AS day, CAST(hour({_SLOT_LOCAL}) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS user_slots
FROM (SELECT DISTINCT s.station_id, s.imsi, slot
      FROM ({_SITE_SESSIONS_SQL}) s,
           LATERAL (SELECT unnest(range(s.start_ms // 10000, s.end_ms // 10000 + 1)) AS slot))
GROUP BY ALL
"""

SESSION_SLOTS_SQL = "SELECT station_id, imsi, slot FROM (" + _ROW_SLOTS_SQL.format(sessions=_ALL_SESSIONS_SQL) + ")"

SLOT_PRESENCE_SQL = f"SELECT DISTINCT station_id, imsi, slot FROM ({SESSION_SLOTS_SQL})"

SLOT_CONCURRENCY_SQL = f"""
SELECT station_id, slot, CAST(count(DISTINCT imsi) AS BIGINT) AS n_users
FROM ({SESSION_SLOTS_SQL}) GROUP BY ALL
"""

_SITE_CONCURRENCY_SQL = f"""
SELECT station_id, slot, CAST(count(DISTINCT imsi) AS BIGINT) AS n_users
FROM ({_PRESENCE_SQL.format(sessions=_SITE_SESSIONS_SQL)}) GROUP BY ALL
"""

HOURLY_LOAD_STATS_SQL = f"""
SELECT station_id, CAST({_SLOT_LOCAL} AS DATE) AS day, CAST(hour({_SLOT_LOCAL}) AS INTEGER) AS hour,
       CAST(sum(n_users) AS BIGINT) AS user_slots, CAST(count(*) AS BIGINT) AS active_slots,
       sum(n_users) / count(*) AS mean_users
FROM ({_SITE_CONCURRENCY_SQL}) GROUP BY ALL
"""

HOURLY_PEAK_CONCURRENCY_SQL = f"""
SELECT station_id, day, hour, max(n_users) AS peak_users,
       min(slot) FILTER (WHERE n_users = peak) AS peak_slot
FROM (SELECT *, CAST({_SLOT_LOCAL} AS DATE) AS day, CAST(hour({_SLOT_LOCAL}) AS INTEGER) AS hour,
             max(n_users) OVER (PARTITION BY station_id, CAST({_SLOT_LOCAL} AS DATE), hour({_SLOT_LOCAL})) AS peak
      FROM ({_SITE_CONCURRENCY_SQL}))
GROUP BY station_id, day, hour
"""

TOP_STATION_SLOTS_SQL = f"""
SELECT * FROM ({_SITE_CONCURRENCY_SQL}) ORDER BY n_users DESC, station_id, slot LIMIT 10
"""

TOP_STATION_HOURS_SQL = f"SELECT * FROM ({HOURLY_LOAD_SQL}) ORDER BY user_slots DESC, station_id, day, hour LIMIT 10"

HOURLY_LOAD_PROFILE_SQL = f"""
SELECT station_id, hour, CAST(count(*) AS BIGINT) AS n_days, avg(user_slots) AS mean_user_slots,
       max(user_slots) AS max_user_slots
FROM ({HOURLY_LOAD_SQL}) GROUP BY station_id, hour
"""

REGION_SESSIONS_SQL = f"SELECT station_id, imsi, start_ms, end_ms FROM conn_log WHERE {_IN_SITE}"

OVERLONG_SESSIONS_SQL = f"""
SELECT *, end_ms - start_ms AS length_ms FROM conn_log
WHERE end_ms IS NOT NULL AND end_ms - start_ms > {DEFAULT_MAX_SESSION_MS}
"""


def site_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions inside the site box, with their log set."""
    return conn_log(spark, data_dir).where(
        in_box("lon", "lat", schemas.SITE_BOX)
    ).select("station_id", "imsi", "start_ms", "end_ms", "log_set")


def site_slots(spark: SparkSession, data_dir: str, coverage: str = "sampled") -> DataFrame:
    return cc.session_slots(site_sessions(spark, data_dir), coverage=coverage)


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-box station, local day and hour: the sum over 10-second slots of subscribers present."""
    return cc.hourly_load_of_sessions(site_sessions(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site-box station's daily load curve: per local hour of day, days with presence, mean and peak load."""
    return cc.hourly_load_profile(hourly_load(spark, data_dir))


def hourly_load_by_day_of_week(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Site-box hourly load of the archive averaged over days of the same weekday, for capacity planning.

    The days covered are those that name a log set (``SETmmdd`` of ``year``).
    """
    archive = conn_archive(spark, data_dir)
    day = F.to_date(F.concat(F.lit(str(year)), F.substring("log_set", 4, 4)), "yyyyMMdd")
    hourly = cc.hourly_load_of_sessions(cc.region_sessions(archive))
    return cc.hourly_load_by_weekday(hourly, archive.select(day.alias("day")).distinct())


def station_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local hour of day, how long subscribers stay connected without a break."""
    return cc.dwell_time(cc.stays(conn_log(spark, data_dir)))


def hourly_load_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load where a session counts in every slot its interval overlaps."""
    return cc.hourly_load_of_sessions(site_sessions(spark, data_dir), coverage="overlap")


def hourly_load_per_log_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load computed separately within each log set, as one run per set would."""
    return cc.hourly_load_of_sessions(site_sessions(spark, data_dir), keep=("log_set",))


def hourly_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load with active slots and mean subscribers per active slot."""
    return cc.hourly_load_stats_of_sessions(site_sessions(spark, data_dir))


def hourly_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-box station and local hour, the busiest slot's subscriber count and the earliest such slot."""
    return cc.hourly_peak_concurrency(cc.slot_concurrency_of_sessions(site_sessions(spark, data_dir)))


def session_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot each session of every station is seen in; a multiset over session rows."""
    return cc.session_slots(conn_log(spark, data_dir))


def slot_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (station, imsi, slot) over all stations."""
    return cc.slot_presence_of_sessions(conn_log(spark, data_dir))


def slot_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers per station and slot over all stations."""
    return cc.slot_concurrency_of_sessions(conn_log(spark, data_dir))


def top_station_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest (station, slot) pairs of the site box."""
    return cc.top_station_slots(cc.slot_concurrency_of_sessions(site_sessions(spark, data_dir)), 10)


def top_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest hourly site-box loads."""
    return cc.top_station_hours(hourly_load(spark, data_dir), 10)


def region_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-box rows projected to station, subscriber, start and end."""
    return cc.region_sessions(conn_log(spark, data_dir), schemas.SITE_BOX)


def overlong_sessions(spark: SparkSession, data_dir: str, max_ms: int = DEFAULT_MAX_SESSION_MS) -> DataFrame:
    """Rows longer than ``max_ms`` (default two hours), flagged before slot expansion."""
    return cc.overlong_sessions(conn_log(spark, data_dir), max_ms)

