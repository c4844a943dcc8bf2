"""Concurrency: subscribers present per station and 10-second slot, rolled up per hour.

Plan shape.  Slot-level operators expand sessions to the slots they cover
with ``explode(sequence(...))``, one row per slot (never one per second), and
de-duplicate (station, imsi, slot) with a partial aggregate on the map side;
the shuffle key includes the slot, so a hot station or subscriber spreads
over all reducers.  Hourly load skips the slot rows altogether: a session
becomes one row per quarter hour with a bit mask of its slots, merged with
``bit_or`` (``presence_masks``).  Roll-ups aggregate per UTC quarter hour and
convert only those few rows to local time, which is exact for every zone
whose offset is a whole number of quarter hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope import schemas
from cellscope.functions.geo import in_box
from cellscope.functions.timecols import floor_div, has_day, hour_of_day_fixed, local_wallclock
from cellscope.operators.spreading import tasks_for

QUARTER_MS = 900_000
#: Slots or quarter hours that a session is expanded to at a time.
RANGE_BLOCK = 65_536


def region_sessions(sessions: DataFrame, box=schemas.SITE_BOX) -> DataFrame:
    """Sessions with a position inside ``box``: station, subscriber, start and end.

    NULL ids or end times pass through; later operators drop what they cannot use.
    """
    return sessions.where(in_box("lon", "lat", box)).select("station_id", "imsi", "start_ms", "end_ms")


def usable_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that can be placed in time: ids and end present, end not before start, both on a day of the calendar."""
    return sessions.where(
        F.col("station_id").isNotNull()
        & F.col("imsi").isNotNull()
        & F.col("start_ms").isNotNull()
        & F.col("end_ms").isNotNull()
        & (F.col("end_ms") >= F.col("start_ms"))
        & has_day("start_ms")
        & has_day("end_ms")
    )


def _limited(sessions: DataFrame, max_duration_ms: int | None) -> DataFrame:
    """Sessions, or an error that names the first longer one that a task meets."""
    if max_duration_ms is None:
        return sessions
    parts = [F.lit("session longer than max_duration_ms: station "), "station_id", F.lit(", subscriber "), "imsi", F.lit(", start "), F.col("start_ms").cast("string")]
    long = (F.col("end_ms") - F.col("start_ms")) > F.lit(max_duration_ms)
    return sessions.withColumn("end_ms", F.when(long, F.raise_error(F.concat(*parts)).cast("long")).otherwise(F.col("end_ms")))


def _explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """One row for each whole number from ``first`` to ``last``, by blocks, so that no array grows with a corrupt end time."""
    blocks = F.sequence(floor_div("_first", RANGE_BLOCK), floor_div("_last", RANGE_BLOCK))
    spread = df.withColumns({"_first": first, "_last": last}).withColumn("_block", F.explode(blocks))
    start = F.col("_block") * F.lit(RANGE_BLOCK)
    inside = F.sequence(F.greatest("_first", start), F.least(F.col("_last"), start + F.lit(RANGE_BLOCK - 1)))
    return spread.withColumn(name, F.explode(inside)).drop("_first", "_last", "_block")


def overlong_sessions(sessions: DataFrame, max_ms: int) -> DataFrame:
    """Rows whose length ``end_ms - start_ms`` exceeds ``max_ms``, with ``length_ms``.

    Run before slot expansion to find corrupt end times that would expand
    into very many slots.  NULL ends and reversed intervals are never flagged.
    """
    if max_ms <= 0:
        raise ValueError("max_ms must be positive")
    length = F.col("end_ms") - F.col("start_ms")
    return sessions.where(F.col("end_ms").isNotNull() & (length > F.lit(max_ms))).withColumn("length_ms", length)


def _last_covered_ms(coverage: str) -> Column:
    if coverage == "sampled":
        # Presence is sampled at start, start + 1 s, ... while not after the end,
        # so a sub-second tail after the last sample is not seen.
        return F.col("start_ms") + floor_div(F.col("end_ms") - F.col("start_ms"), 1000) * F.lit(1000)
    if coverage == "overlap":
        return F.col("end_ms")
    raise ValueError("coverage must be 'sampled' or 'overlap'")


def session_slots(
    sessions: DataFrame,
    slot_ms: int = schemas.SLOT_MS,
    coverage: str = "sampled",
    max_duration_ms: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per slot a session is seen in: ``station_id, imsi, slot`` (plus ``keep``).

    ``coverage='sampled'`` samples each second from the start, as the
    default rule of the hourly load; ``coverage='overlap'`` counts every slot the interval
    touches.  Sessions ending before they start give no rows.  With
    ``max_duration_ms`` a longer session fails the job instead of expanding
    into millions of rows.
    """
    if coverage == "sampled" and slot_ms < 1000:
        raise ValueError("sampled coverage needs slot_ms >= 1000")
    valid = _limited(usable_sessions(sessions), max_duration_ms).select(*keep, "station_id", "imsi", "start_ms", "end_ms")
    first, last = floor_div("start_ms", slot_ms), floor_div(_last_covered_ms(coverage), slot_ms)
    return _explode_range(valid, first, last, "slot").select(*keep, "station_id", "imsi", "slot")


def slot_presence(slots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (station, imsi, slot): a subscriber counts once per slot however many sessions overlap."""
    return slots.select(*keep, "station_id", "imsi", "slot").distinct()


def slot_concurrency(slots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct subscribers per station and slot: ``station_id, slot, n_users``."""
    return (
        slot_presence(slots, keep)
        .groupBy(*keep, "station_id", "slot")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def _with_local_day_hour(df: DataFrame, ms: Column, tz: str) -> DataFrame:
    local = local_wallclock(ms, tz)
    return df.withColumn("day", local.cast("date")).withColumn("hour", F.hour(local).cast("int"))


def hourly_counts(
    slots: DataFrame,
    slot_ms: int = schemas.SLOT_MS,
    tz: str = schemas.DEFAULT_TZ,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per station, local day and hour: ``user_slots`` (sum of per-slot subscribers) and ``active_slots``.

    Goes through per-slot concurrency because the number of active slots
    needs it.
    """
    if QUARTER_MS % slot_ms:
        raise ValueError("slot_ms must divide 15 minutes")
    conc = slot_concurrency(slots, keep)
    quarter = floor_div(F.col("slot") * F.lit(slot_ms), QUARTER_MS)
    per_quarter = conc.groupBy(*keep, "station_id", quarter.alias("quarter")).agg(
        F.sum("n_users").alias("user_slots"),
        F.count(F.lit(1)).alias("active_slots"),
    )
    located = _with_local_day_hour(per_quarter, F.col("quarter") * F.lit(QUARTER_MS), tz)
    return located.groupBy(*keep, "station_id", "day", "hour").agg(
        F.sum("user_slots").cast("long").alias("user_slots"),
        F.sum("active_slots").cast("long").alias("active_slots"),
    )


def hourly_load(
    slots: DataFrame,
    slot_ms: int = schemas.SLOT_MS,
    tz: str = schemas.DEFAULT_TZ,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per station, local day and hour, the sum over its slots of distinct subscribers present.

    It is neither a peak nor a distinct count of people: a subscriber present
    for the whole hour contributes 360.  Hours without presence have no row.
    The sum over slots of distinct subscribers equals the number of distinct
    (station, imsi, slot) in the hour, so it is counted straight from the
    presence rows without materialising per-slot counts.
    """
    if QUARTER_MS % slot_ms:
        raise ValueError("slot_ms must divide 15 minutes")
    presence = slot_presence(slots, keep)
    quarter = floor_div(F.col("slot") * F.lit(slot_ms), QUARTER_MS)
    per_quarter = presence.groupBy(*keep, "station_id", quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("user_slots")
    )
    located = _with_local_day_hour(per_quarter, F.col("quarter") * F.lit(QUARTER_MS), tz)
    return located.groupBy(*keep, "station_id", "day", "hour").agg(
        F.sum("user_slots").cast("long").alias("user_slots")
    )


SLOTS_PER_QUARTER = QUARTER_MS // schemas.SLOT_MS  # 90 ten-second slots, held in two 64-bit words


def _word_mask(lo: str, hi: str, first_bit: int) -> Column:
    """Bits of slots ``lo..hi`` (0-based in the quarter) that fall in the word starting at ``first_bit``."""
    a = f"greatest({lo}, {first_bit}) - {first_bit}"
    b = f"least({hi}, {first_bit + 63}) - {first_bit}"
    return F.expr(
        f"CASE WHEN {a} <= {b} THEN shiftleft(-1L, {a}) & shiftrightunsigned(-1L, 63 - ({b})) ELSE 0L END"
    )


def presence_masks(
    sessions: DataFrame, coverage: str = "sampled", keep: tuple[str, ...] = (), max_duration_ms: int | None = None, spread: bool = False
) -> DataFrame:
    """Per (station, imsi, UTC quarter hour): the set of 10-second slots present, as two bit words.

    Each session becomes one row per quarter hour it touches instead of one
    row per slot.  ``bit_or`` merges a subscriber's sessions exactly (a
    subscriber counts once per slot however many sessions overlap), and it is
    a fixed-width partial aggregate, so repeated rows and hot keys collapse
    on the map side before the shuffle.  ``lo`` and ``hi`` are the first and
    last slot present.  With ``max_duration_ms`` a longer session fails the
    job with an error that names it.  ``spread`` counts the sessions and deals
    them out by station and quarter hour before they are merged, so that a
    task's memory does not grow with the table.
    """
    slot_ms = schemas.SLOT_MS
    slots = _limited(usable_sessions(sessions), max_duration_ms).select(
        *keep, "station_id", "imsi", floor_div("start_ms", slot_ms).alias("_from"), floor_div(_last_covered_ms(coverage), slot_ms).alias("_to")
    )
    per_quarter = _explode_range(slots, floor_div("_from", SLOTS_PER_QUARTER), floor_div("_to", SLOTS_PER_QUARTER), "quarter")
    base = F.col("quarter") * F.lit(SLOTS_PER_QUARTER)
    bounded = per_quarter.select(
        *keep,
        "station_id",
        "imsi",
        "quarter",
        (F.greatest(F.col("_from"), base) - base).alias("_lo"),
        (F.least(F.col("_to"), base + F.lit(SLOTS_PER_QUARTER - 1)) - base).alias("_hi"),
    )
    words = bounded.select(
        *keep, "station_id", "imsi", "quarter", "_lo", "_hi", _word_mask("_lo", "_hi", 0).alias("w0"), _word_mask("_lo", "_hi", 64).alias("w1")
    )
    masks = words.withColumnsRenamed({"_lo": "lo", "_hi": "hi"})
    return merged_masks(masks, keep, tasks_for(sessions) if spread else None)


def merged_masks(masks: DataFrame, keep: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """One mask for each subscriber, station and quarter hour; merging again, or in any order, changes nothing.

    With ``tasks`` the masks are dealt out to so many tasks first.
    """
    if tasks is not None:
        masks = masks.repartition(tasks, *keep, "station_id", "quarter")
    return masks.groupBy(*keep, "station_id", "imsi", "quarter").agg(
        F.bit_or("w0").alias("w0"), F.bit_or("w1").alias("w1"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def slot_presence_of_sessions(
    sessions: DataFrame, coverage: str = "sampled", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct (station, imsi, slot), de-duplicated through presence masks.

    The shuffle moves one merged mask per subscriber and quarter hour; the
    slots are expanded from its set bits afterwards, without another shuffle:
    only the range from the first to the last slot present is generated, and
    a bit test drops the gaps between merged sessions.
    """
    return slots_of_masks(presence_masks(sessions, coverage, keep, spread=True), keep)


def _set_bits(masks: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """A row for every bit of merged presence masks, with its number in the quarter hour as ``_i``."""
    bits = masks.select(*keep, "station_id", "imsi", "quarter", "w0", "w1", F.explode(F.sequence("lo", "hi")).alias("_i")).withColumn("_i", F.col("_i").cast("int"))
    is_set = F.expr(
        "CASE WHEN _i < 64 THEN (shiftrightunsigned(w0, _i) & 1L) = 1L"
        " ELSE (shiftrightunsigned(w1, _i - 64) & 1L) = 1L END"
    )
    return bits.where(is_set)


def _slot() -> Column:
    return (F.col("quarter") * F.lit(SLOTS_PER_QUARTER) + F.col("_i")).alias("slot")


def slots_of_masks(masks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``station_id, imsi, slot`` for every bit of merged presence masks."""
    return _set_bits(masks, keep).select(*keep, "station_id", "imsi", _slot())


def slot_concurrency_of_masks(masks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Slot concurrency from merged presence masks, counted where the masks of a station's quarter hour lie together."""
    counts = _set_bits(masks, keep).groupBy(*keep, "station_id", "quarter", "_i").agg(F.count(F.lit(1)).alias("n_users"))
    return counts.select(*keep, "station_id", _slot(), "n_users")


def slot_concurrency_of_sessions(
    sessions: DataFrame, coverage: str = "sampled", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct subscribers per station and slot: ``station_id, slot, n_users``."""
    return slot_concurrency_of_masks(presence_masks(sessions, coverage, keep, spread=True), keep)


def hourly_load_of_sessions(
    sessions: DataFrame,
    coverage: str = "sampled",
    tz: str = schemas.DEFAULT_TZ,
    keep: tuple[str, ...] = (),
    max_duration_ms: int | None = None,
) -> DataFrame:
    """Hourly load straight from sessions, through per-quarter presence masks.

    Gives exactly ``hourly_load(session_slots(sessions, coverage=coverage))``
    while shuffling one row per subscriber and quarter hour rather than one
    per slot.
    """
    return hourly_load_of_masks(presence_masks(sessions, coverage, keep, max_duration_ms), tz, keep)


def hourly_load_of_masks(masks: DataFrame, tz: str = schemas.DEFAULT_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hourly load from merged presence masks."""
    present = (F.bit_count("w0") + F.bit_count("w1")).cast("long")
    per_quarter = masks.groupBy(*keep, "station_id", "quarter").agg(F.sum(present).alias("user_slots"))
    located = _with_local_day_hour(per_quarter, F.col("quarter") * F.lit(QUARTER_MS), tz)
    return located.groupBy(*keep, "station_id", "day", "hour").agg(
        F.sum("user_slots").cast("long").alias("user_slots")
    )


def hourly_load_stats_of_sessions(
    sessions: DataFrame, coverage: str = "sampled", tz: str = schemas.DEFAULT_TZ
) -> DataFrame:
    """Hourly load with active slots and mean subscribers per active slot, through presence masks.

    A slot is active when any subscriber is present, so the active slots of
    a quarter are the bits of the OR of its subscribers' masks.
    """
    masks = presence_masks(sessions, coverage)
    present = (F.bit_count("w0") + F.bit_count("w1")).cast("long")
    per_quarter = masks.groupBy("station_id", "quarter").agg(
        F.sum(present).alias("user_slots"), F.bit_or("w0").alias("a0"), F.bit_or("w1").alias("a1")
    )
    located = _with_local_day_hour(per_quarter, F.col("quarter") * F.lit(QUARTER_MS), tz)
    counts = located.groupBy("station_id", "day", "hour").agg(
        F.sum("user_slots").cast("long").alias("user_slots"),
        F.sum(F.bit_count("a0") + F.bit_count("a1")).cast("long").alias("active_slots"),
    )
    return counts.withColumn("mean_users", F.col("user_slots") / F.col("active_slots"))


def hourly_load_stats(
    slots: DataFrame, slot_ms: int = schemas.SLOT_MS, tz: str = schemas.DEFAULT_TZ
) -> DataFrame:
    """Hourly load with the number of active slots and mean subscribers per active slot."""
    counts = hourly_counts(slots, slot_ms, tz)
    return counts.select(
        "station_id",
        "day",
        "hour",
        "user_slots",
        "active_slots",
        (F.col("user_slots") / F.col("active_slots")).alias("mean_users"),
    )


def hourly_peak_concurrency(
    concurrency: DataFrame, slot_ms: int = schemas.SLOT_MS, tz: str = schemas.DEFAULT_TZ
) -> DataFrame:
    """Per station, local day and hour: the largest slot concurrency and the earliest slot reaching it.

    Takes per-slot concurrency (``station_id, slot, n_users``).
    """
    conc = concurrency
    conc = _with_local_day_hour(conc, F.col("slot") * F.lit(slot_ms), tz)
    best = F.max_by(F.col("slot"), F.struct(F.col("n_users"), -F.col("slot")))
    return conc.groupBy("station_id", "day", "hour").agg(
        F.max("n_users").alias("peak_users"), best.alias("peak_slot")
    )


def top_station_slots(concurrency: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (station, slot) pairs; ties by station, then slot."""
    return concurrency.orderBy(F.desc("n_users"), "station_id", "slot").limit(k)


def top_station_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest hourly loads; a station may appear several times."""
    return hourly.orderBy(F.desc("user_slots"), "station_id", "day", "hour").limit(k)


def hourly_load_profile(hourly: DataFrame) -> DataFrame:
    """A station's daily load curve: per local hour of day, over the days with presence in that hour.

    ``n_days`` counts those days; ``mean_user_slots`` and ``max_user_slots``
    summarise their hourly loads.  Hours never busy have no row.
    """
    return hourly.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("user_slots").alias("mean_user_slots"),
        F.max("user_slots").alias("max_user_slots"),
    )


def hourly_load_by_weekday(hourly: DataFrame, covered: DataFrame) -> DataFrame:
    """Mean hourly load per station, weekday (1 = Monday) and hour over the ``covered`` days (distinct ``day``).

    A covered day without load counts as 0, and load on any other day is ignored.
    """
    weekday = (F.weekday("day") + 1).cast("int").alias("weekday")
    days = covered.groupBy(weekday).agg(F.count(F.lit(1)).alias("n_days"))
    sums = hourly.join(covered, "day", "left_semi").groupBy("station_id", weekday, "hour").agg(F.sum("user_slots").alias("_sum"))
    return sums.join(days, "weekday").select(
        "station_id", "weekday", "hour", "n_days", (F.col("_sum") / F.col("n_days")).alias("mean_user_slots")
    )


def stays(sessions: DataFrame) -> DataFrame:
    """``station_id, imsi, start_ms, end_ms``: sessions of a subscriber on a station that share an instant, merged.

    Sessions are dealt out by subscriber and station, to more tasks for more
    sessions, and those that start together are merged before the rest are sorted.
    """
    dealt = usable_sessions(sessions).select("station_id", "imsi", "start_ms", "end_ms").repartition(tasks_for(sessions), "station_id", "imsi")
    starts = dealt.groupBy("station_id", "imsi", "start_ms").agg(F.max("end_ms").alias("end_ms"))
    in_time = Window.partitionBy("station_id", "imsi").orderBy("start_ms")
    before = F.max("end_ms").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = starts.withColumn("_new", F.when(F.col("start_ms") <= before, 0).otherwise(1))
    return (
        begins.withColumn("_stay", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("station_id", "imsi", "_stay")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
        .drop("_stay")
    )


def dwell_time(merged: DataFrame, utc_offset_hours: int = schemas.DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Number and mean length of stays per station and hour of day, at a fixed offset, in which they start."""
    return merged.groupBy("station_id", hour_of_day_fixed("start_ms", utc_offset_hours).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_stays"), F.avg(F.col("end_ms") - F.col("start_ms")).alias("mean_stay_ms")
    )
