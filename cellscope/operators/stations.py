"""Station quality: outcome shares, rankings by connection count, load against success.

Summaries arrive in file order (``line_no``): rankings take each station's
**first** row, the hourly table takes the **last** row per station and hour.
Both are plain aggregates (``min_by`` / ``max_by``) with partial aggregation,
never a sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.timecols import floor_div, hour_of_day_fixed, local_wallclock
from cellscope.operators.ordering import global_rank, nth, top_k
from cellscope.operators.spreading import tasks_for
from cellscope.sources.workspace import checkpointed

def rank_order() -> list[Column]:
    """Busiest first; equal counts by station id, so every rank is distinct."""
    return [F.desc("n_conn"), F.asc("station_id")]


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def kpi_measures() -> list[Column]:
    """Aggregates of the station summary over connection rows."""
    outcome = F.col("outcome")
    return [
        _share(outcome == F.lit("success")).alias("success_rate"),
        F.avg("response_ms").alias("avg_response"),
        _share(F.col("retransmitted") == F.lit(True)).alias("retransmit_rate"),
        _share(outcome == F.lit("no_reason")).alias("no_reason_rate"),
        _share(outcome == F.lit("server")).alias("server_rate"),
        _share(outcome == F.lit("tcp")).alias("tcp_rate"),
        F.count(F.lit(1)).alias("n_conn"),
    ]


def connections(sessions: DataFrame) -> DataFrame:
    """Rows that count as connections: station and outcome present; repeats count."""
    return sessions.where(F.col("station_id").isNotNull() & F.col("outcome").isNotNull())


def station_kpi(sessions: DataFrame) -> DataFrame:
    """Per station: outcome shares, mean response, retransmission rate and connection count."""
    return connections(sessions).groupBy("station_id").agg(*kpi_measures())


def station_hour_kpi(sessions: DataFrame, utc_offset_hours: int = schemas.DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """The same measures per station and hour of day at a fixed offset, pooling days."""
    return (
        connections(sessions)
        .withColumn("hour", hour_of_day_fixed("start_ms", utc_offset_hours))
        .groupBy("station_id", "hour")
        .agg(*kpi_measures())
    )


def station_hour_kpi_per_day(sessions: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """The same measures per station, local day and hour, without pooling days."""
    local = local_wallclock("start_ms", tz)
    return (
        connections(sessions)
        .withColumn("day", local.cast("date"))
        .withColumn("hour", F.hour(local).cast("int"))
        .groupBy("station_id", "day", "hour")
        .agg(*kpi_measures())
    )


def first_per_station(df: DataFrame, value: str = "n_conn", order_by: str = "line_no") -> DataFrame:
    """One ``value`` per station: that of its first row by ``order_by``."""
    return df.groupBy("station_id").agg(F.min_by(F.col(value), F.col(order_by)).alias(value))


def last_per_station_hour(hour_kpi: DataFrame, order_by: str = "line_no") -> DataFrame:
    """One row per (station, hour): the last row by ``order_by``, all columns unchanged."""
    cols = hour_kpi.columns
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by))
    return hour_kpi.groupBy("station_id", "hour").agg(latest.alias("_row")).select("_row.*")


def station_hour_map(hour_kpi: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Per station, the last row of each hour nested as ``map<hour, struct<metrics, n_conn>>``."""
    last = last_per_station_hour(hour_kpi, order_by)
    entry = F.struct(
        F.col("hour"),
        F.struct(*[F.col(m) for m in schemas.METRICS], F.col("n_conn")),
    )
    return last.groupBy("station_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("by_hour")
    )


def rank_stations(kpi: DataFrame) -> DataFrame:
    """All stations of a daily summary by first-row connection count, busiest first, ranks 1..n."""
    counts = first_per_station(kpi)
    return global_rank(counts, rank_order(), "station_rank")


def top_stations(counts: DataFrame, k: int = 9) -> DataFrame:
    """The ``k`` busiest stations of (station_id, n_conn) with their rank."""
    return top_k(counts, rank_order(), k, "station_rank")


def busiest_station(counts: DataFrame) -> DataFrame:
    return top_k(counts, rank_order(), 1)


def nth_station(counts: DataFrame, rank: int = 12) -> DataFrame:
    """The station at 1-based ``rank``; empty when there are fewer stations."""
    return nth(counts, rank_order(), rank)


def ranked_station_profile(hour_kpi: DataFrame, kpi: DataFrame, rank: int = 12) -> DataFrame:
    """Last-per-hour rows of the station at ``rank`` of the daily summary.

    The picked station is one row, so the semi join broadcasts a single row.
    """
    picked = nth_station(first_per_station(kpi), rank).select("station_id")
    return last_per_station_hour(hour_kpi).join(F.broadcast(picked), "station_id", "left_semi")


def load_success_curve(hour_kpi: DataFrame) -> DataFrame:
    """Per station, its hourly (n_conn, success_rate) points in ascending order of load.

    ``point`` numbers a station's rows by n_conn, then success_rate (NULL
    first), then hour; the window is partitioned by station and holds at most
    one row per hour of day.
    """
    order = Window.partitionBy("station_id").orderBy(
        F.col("n_conn").asc(), F.col("success_rate").asc_nulls_first(), F.col("hour").asc()
    )
    return hour_kpi.select(
        "station_id",
        F.row_number().over(order).cast("int").alias("point"),
        "hour",
        "n_conn",
        "success_rate",
    )


def success_load_fit(hour_kpi: DataFrame, min_points: int = 3) -> DataFrame:
    """Per station, the least-squares line success_rate = intercept + slope * n_conn.

    Uses rows with a success rate; stations with fewer than ``min_points``
    rows or a single distinct n_conn have no row.
    """
    y, x = F.col("success_rate"), F.col("n_conn").cast("double")
    usable = hour_kpi.where(y.isNotNull() & F.col("n_conn").isNotNull())
    fit = usable.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.min("n_conn").alias("_lo"),
        F.max("n_conn").alias("_hi"),
    )
    return fit.where((F.col("n_points") >= F.lit(min_points)) & (F.col("_lo") < F.col("_hi"))).drop("_lo", "_hi")


def top_station_by_load(hourly: DataFrame, pick: str = "first") -> DataFrame:
    """The station with the largest hourly load value.

    ``pick='first'`` takes each station's first row by (day, hour, line_no),
    the default rule; ``pick='max'`` takes its peak hour.
    """
    if pick == "first":
        order = F.struct("day", "hour", "line_no") if "line_no" in hourly.columns else F.struct("day", "hour")
        per_station = hourly.groupBy("station_id").agg(F.min_by("user_slots", order).alias("user_slots"))
    elif pick == "max":
        per_station = hourly.groupBy("station_id").agg(F.max("user_slots").alias("user_slots"))
    else:
        raise ValueError("pick must be 'first' or 'max'")
    return top_k(per_station, [F.desc("user_slots"), F.asc("station_id")], 1)


def station_position_variants(sessions: DataFrame) -> DataFrame:
    """Every logged position of each station, how often, its share and the station's number of positions."""
    per_position = (
        sessions.where(F.col("station_id").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("station_id", "lon", "lat")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # After the aggregate a station has one row per position, so this window is small.
    station = Window.partitionBy("station_id")
    return per_position.select(
        "station_id",
        "lon",
        "lat",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(station)).alias("share"),
        F.count(F.lit(1)).over(station).alias("n_positions"),
    )


def quality_change(before: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each station's success in ``sessions`` against its earlier daily summaries, with the z score of the change.

    Of a day's repeated summary rows the first in file order counts.  The z
    score is that of two proportions; it is NULL where all or no connections
    succeeded.  Stations missing on either side are left out.
    """
    day = before.groupBy("station_id", "day").agg(F.min_by(F.struct("n_conn", "success_rate"), "line_no").alias("_d"))
    weight, rate = F.col("_d.n_conn"), F.col("_d.success_rate")
    earlier = day.where(rate.isNotNull() & (weight > 0)).groupBy("station_id").agg(
        F.sum(weight).cast("long").alias("n_before"), (F.sum(weight * rate) / F.sum(weight)).alias("success_before")
    )
    now = connections(sessions).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_now"), _share(F.col("outcome") == F.lit("success")).alias("success_now")
    )
    p = (F.col("n_before") * F.col("success_before") + F.col("n_now") * F.col("success_now")) / (F.col("n_before") + F.col("n_now"))
    spread = F.sqrt(F.col("_p") * (1 - F.col("_p")) * (1 / F.col("n_before") + 1 / F.col("n_now")))
    z = F.when((F.col("_p") > 0) & (F.col("_p") < 1), F.round((F.col("success_now") - F.col("success_before")) / spread, 6))
    return earlier.join(now, "station_id").withColumn("_p", p).withColumn("z", z).drop("_p")


def success_by_concurrency(sessions: DataFrame, load: DataFrame) -> DataFrame:
    """Success rate of each station's connections by the number of subscribers present when they start.

    ``load`` has ``station_id, slot, n_users``; a slot missing there has
    nobody present.  Connections are counted per slot before they meet it.
    Both sides are dealt out by station and slot, to more tasks for more sessions.
    """
    tasks = tasks_for(sessions)
    succeeded = F.when(F.col("outcome") == F.lit("success"), 1).otherwise(0).alias("_good")
    started = connections(sessions).select("station_id", floor_div("start_ms", schemas.SLOT_MS).alias("slot"), succeeded)
    starts = started.repartition(tasks, "station_id", "slot").groupBy("station_id", "slot").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_good").alias("_good")
    )
    return (
        starts.join(load.repartition(tasks, "station_id", "slot"), ["station_id", "slot"], "left")
        .groupBy("station_id", F.coalesce("n_users", F.lit(0).cast("long")).alias("n_users"))
        .agg(F.sum("_n").alias("n_conn"), (F.sum("_good") / F.sum("_n")).alias("success_rate"))
    )


def kpi_at_connection(sessions: DataFrame, kpi: DataFrame, tz: str = schemas.DEFAULT_TZ) -> DataFrame:
    """Each connection with its station's newest usable summary from an earlier local day, null if there is none.

    Adds ``kpi_day, kpi_success_rate, kpi_n_conn``.  Of a station's summaries
    of one day the first in the file counts; one without connections or
    success rate is not usable.  The search runs over the days on which a
    station has connections, one row each, so the connections themselves meet
    only the result for their own station and day.
    """
    row = F.struct("success_rate", "n_conn")
    daily = kpi.groupBy("station_id", "day").agg(F.min_by(row, "line_no").alias("_k"))
    usable = daily.where(F.col("_k.success_rate").isNotNull() & (F.col("_k.n_conn") != 0))
    known = usable.select("station_id", "day", F.struct(F.col("day").alias("day"), "_k.success_rate", "_k.n_conn").alias("_kpi"))
    placed = sessions.withColumn("_day", local_wallclock("start_ms", tz).cast("date"))
    days = placed.where("station_id IS NOT NULL").select("station_id", F.col("_day").alias("day")).distinct()
    # Summaries of the same day sort behind the connections of that day, so only earlier ones lie before them.
    both = days.withColumn("_kpi", F.lit(None).cast(known.schema["_kpi"].dataType)).unionByName(known)
    in_time = Window.partitionBy("station_id").orderBy("day", F.col("_kpi").isNotNull())
    newest = both.withColumn("_newest", F.last("_kpi", ignorenulls=True).over(in_time)).where("_kpi IS NULL")
    found = newest.select("station_id", F.col("day").alias("_day"), "_newest")
    return placed.join(found, ["station_id", "_day"], "left").select(
        *[placed[c] for c in sessions.columns],
        F.col("_newest.day").alias("kpi_day"),
        F.col("_newest.success_rate").alias("kpi_success_rate"),
        F.col("_newest.n_conn").alias("kpi_n_conn"),
    )


def station_cover(sessions: DataFrame, k: int = 9) -> DataFrame:
    """``position, station_id, n_new, n_reached``: stations that reach most subscribers, each chosen for those it adds.

    Ties go to the smallest station id; the choice ends early when no station
    adds a subscriber.  No choice of ``k`` stations reaches more than about
    1.6 times as many.  Each round drops the subscribers just reached, so the
    rows left shrink; only the chosen station and its count go to the driver.
    """
    left = sessions.where(F.col("station_id").isNotNull() & F.col("imsi").isNotNull()).select("station_id", "imsi").distinct()
    chosen, reached = [], 0
    while len(chosen) < k:
        left = checkpointed(left)
        best = left.groupBy("station_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "station_id").first()
        if best is None:
            break
        reached += best.n
        chosen.append((len(chosen) + 1, best.station_id, best.n, reached))
        left = left.join(left.where(F.col("station_id") == best.station_id).select("imsi"), "imsi", "left_anti")
    return sessions.sparkSession.createDataFrame(chosen, "position int, station_id string, n_new long, n_reached long")
