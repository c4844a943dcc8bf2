"""Interleaving of sources to target weights by Pfair scheduling.

The texts of a source are cut into blocks of equal volume.  With a weight of
w, a source's k-th block may start at k / w and is due at (k + 1) / w.  Taking
the earliest deadline among the blocks that may start puts each of them
between these times, so every source stays within one block of its share.

Periods of slots are scheduled apart from each other, on as many executors as
there are.  What each source has read when a period starts comes from one
period of warm-up before it, and the period then ends where the warm-up of the
next one does (see :func:`block_slots`).  When a source ends, a new phase
shares its slots among the others.

Small sources share the slots of a pool, which has the sum of their targets.
In it a text is due when its source, at its own target, would have read it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellscope.sources.workspace import checkpointed

#: Slots of a period.  Sources with a target below one of them are pooled.
SLOTS = 256
BLOCK_CHARS = 65_536
#: Parts into which every source is dealt, so that no task holds a whole one.
PARTS = 4096
#: Periods that one row of a phase unfolds into at a time.
PERIODS = 4096
PHASES = "phase int, first_slot long, n_slots long, whole long, sources array<struct<pool string, share long, first_block long, n_blocks long>>"


def whole_shares(weights: dict[str, float], whole: int, slots: int) -> dict[str, int]:
    """The weights as integers that sum to ``whole``, none below a slot a period."""
    total = sum(weights.values())
    shares = {s: max(int(w / total * whole), whole // slots) for s, w in weights.items()}
    shares[max(shares, key=lambda s: (shares[s], s))] += whole - sum(shares.values())
    return shares


def phases(blocks: dict[str, int], weights: dict[str, float], slots: int) -> Iterator[tuple]:
    """Rows of ``PHASES``: until when the same sources share the slots, and how many blocks each reads by then.

    Each phase ends when a source does, so there are at most as many as
    sources.  Shares are integers, as fine as the products of slots and
    shares allow in 64 bits.
    """
    done, first = dict.fromkeys(blocks, 0), 0
    whole = 2**61 // (sum(blocks.values()) + len(blocks) + 2) // slots * slots
    for phase in count():
        left = {s: blocks[s] - done[s] for s in sorted(blocks) if done[s] < blocks[s]}
        if not left:
            return
        shares = whole_shares({s: weights[s] for s in left}, whole, slots)
        length = min(-(-n * whole // shares[s]) for s, n in left.items())
        read = {s: length * shares[s] // whole for s in left}
        # Blocks that have started but aren't due: those that could start first are read.
        begun = sorted((read[s] * whole // shares[s], s) for s in left if length * shares[s] % whole)
        for _, s in begun[: length - sum(read.values())]:
            read[s] = min(read[s] + 1, left[s])
        yield phase, first, length, whole, [(s, shares[s], done[s], read[s]) for s in left]
        for s in left:
            done[s] += read[s]
        first += length


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _opens(share: Column, nth: Column) -> Column:
    """The first slot in which a source's ``nth`` block may be read."""
    return _div(nth * F.col("whole"), share)


def _due(share: Column, nth: Column) -> Column:
    """The slot before which a source's ``nth`` block must be read."""
    return _div((nth + 1) * F.col("whole") + share - 1, share)


def most_urgent_read(shares: Column, slot: Column) -> Column:
    """Blocks of each source at a slot if, of those begun but not due, the most urgent ones are read."""
    due_by_now = F.transform(shares, lambda share: _div(share * slot, F.col("whole")))

    def with_begun(read: Column) -> Column:
        missing = slot - F.aggregate(read, F.lit(0).cast("long"), lambda total, n: total + n)
        begun = F.zip_with(shares, read, lambda share, n: F.when(share * slot % F.col("whole") > 0, _due(share, n)))
        ranked = F.array_sort(F.filter(F.transform(begun, lambda due, i: F.when(due.isNotNull(), F.struct(due.alias("due"), i.alias("source")))), F.isnotnull))
        chosen = F.slice(ranked, F.lit(1), missing.cast("int"))["source"]
        return _let(chosen, lambda some: F.transform(read, lambda n, i: n + F.array_contains(some, i).cast("long")))

    return _let(due_by_now, with_begun)


def earliest_deadline_first(shares: Column, start: Column, until: Column, first: Column, last: Column) -> Column:
    """Slots ``first`` to ``last``, the latter left out, for sources that have read ``start`` blocks and stop at ``until``.

    Returns ``sources``, with the blocks ``done`` by each, and ``order``, the
    ``source`` and its ``nth`` block for every slot.
    """

    def source(share: Column, done: Column, stop: Column) -> Column:
        return F.struct(
            share.alias("share"), done.alias("done"), stop.alias("stop"), _opens(share, done).alias("opens"), _due(share, done).alias("due")
        )

    def step(state: Column, slot: Column) -> Column:
        ready = F.transform(
            state["sources"],
            lambda s, i: F.when((s["done"] < s["stop"]) & (s["opens"] <= slot), F.struct(s["due"].alias("due"), i.alias("source"), s["done"].alias("nth"))),
        )

        def read(chosen: Column) -> Column:
            moved = F.transform(
                state["sources"], lambda s, i: F.when(i == chosen["source"], source(s["share"], s["done"] + 1, s["stop"])).otherwise(s)
            )
            return F.struct(moved.alias("sources"), F.concat(state["order"], F.array(F.struct(chosen["source"], chosen["nth"]))).alias("order"))

        return _let(F.array_min(ready), read)

    pairs = F.zip_with(shares, start, lambda share, done: F.struct(share.alias("share"), done.alias("done")))
    sources = F.zip_with(pairs, until, lambda p, stop: source(p["share"], p["done"], stop))
    nothing = F.array().cast("array<struct<source: int, nth: bigint>>")
    return F.aggregate(F.sequence(first, last - 1), F.struct(sources.alias("sources"), nothing.alias("order")), step)


def block_slots(plan: DataFrame, slots: int) -> DataFrame:
    """``pool, block, phase, slot``: the slot of every block of every source, from rows of ``PHASES``.

    Two periods must agree on what is read at their border without scheduling
    all slots before it.  Suppose that a period earlier the most urgent of
    the blocks begun had been read: nothing after that can come too late.  Slots scheduled
    from there lead to a state at the border that also leaves room
    for all blocks before it, as every source has at least a slot a period.
    So the slots between two such borders can always keep all times.
    """
    n = F.greatest(F.lit(1), F.floor(F.col("n_slots") / slots))  # the last period takes what is left over
    some = plan.select("phase", n.alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(PERIODS).cast("long"))).alias("_at"))
    numbers = some.select("phase", "n", F.explode(F.sequence("_at", F.least(F.col("_at") + PERIODS, F.col("n")) - 1)).alias("period"))
    # Rows are few but each is much work, so their number of tasks is given; Spark would join tasks by their bytes.
    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row for each source that ends, and so at most one for each slot of a period.
    periods = numbers.repartition(tasks, "phase", "period").join(F.broadcast(plan), "phase")
    first = F.col("period") * slots
    last = F.when(F.col("period") == F.col("n") - 1, F.col("n_slots")).otherwise(first + slots)
    periods = periods.withColumns({"_first": first, "_last": last, "_before": F.greatest(first - slots, F.lit(0))})
    shares = F.col("sources.share")

    def warmed_up(start: Column, end: Column) -> Column:
        endless = F.transform(shares, lambda _: F.lit(2**62))
        return earliest_deadline_first(shares, most_urgent_read(shares, start), endless, start, end)["sources"]["done"]

    begin = F.when(F.col("period") == 0, F.transform(shares, lambda _: F.lit(0).cast("long"))).otherwise(warmed_up(F.col("_before"), F.col("_first")))
    end = F.when(F.col("period") == F.col("n") - 1, F.col("sources.n_blocks")).otherwise(warmed_up(F.col("_first"), F.col("_last")))
    order = earliest_deadline_first(shares, begin, end, F.col("_first"), F.col("_last"))["order"]
    read = periods.select("phase", "first_slot", "_first", "sources", F.posexplode(order).alias("_nth", "_read")).where("_read.source IS NOT NULL")
    source = F.get("sources", F.col("_read.source"))
    return read.select(
        source["pool"].alias("pool"),
        (source["first_block"] + F.col("_read.nth")).alias("block"),
        "phase",
        (F.col("first_slot") + F.col("_first") + F.col("_nth")).alias("slot"),
    )


def source_targets(volumes: DataFrame, weights: dict[str, float] | None, flatten: float, slots: int) -> DataFrame:
    """``key, volume, target, pool`` of every source from ``key, volume``; every pool has a target of a slot or more."""
    if weights:
        given = volumes.sparkSession.createDataFrame([(f"={s}", float(w)) for s, w in weights.items()], "key string, given double")
        volumes = volumes.join(F.broadcast(given), "key", "left")
        others = volumes.where(F.col("given").isNull()).agg(F.sum("volume")).first()[0] or 1
        rest = max(0.0, 1 - sum(weights.values())) or min(weights.values())
        target = F.coalesce("given", F.col("volume") * F.lit(rest / others))
    else:
        target = F.pow(F.col("volume").cast("double"), F.lit(float(flatten)))
    targets = volumes.select("key", "volume", target.alias("target"))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    small = (F.col("key") == "") | (F.col("target") * slots < total)
    pooled, lightest = targets.agg(F.sum(F.when(small, F.col("target"))), F.min(F.when(~small, F.struct("target", "key")))).first()
    if pooled and lightest and pooled * slots < total:
        small |= F.col("key") == lightest["key"]
    return targets.withColumn("pool", F.when(small, "").otherwise(F.col("key")))


def _plan(pools: DataFrame, slots: int, block_chars: int) -> DataFrame:
    """The phases as a table."""
    found = pools.collect()  # at most one for each slot of a period, and the shared one
    rows = list(phases({r.pool: -(-r.volume // block_chars) for r in found}, {r.pool: r.target for r in found}, slots))
    schema = StructType.fromDDL(PHASES)
    shares = schema["sources"].dataType.elementType.names
    named = [dict(zip(schema.names, (*row[:-1], [dict(zip(shares, share)) for share in row[-1]]))) for row in rows]
    # As an Arrow table the rows need no Python workers, which would stay on the executors.
    return pools.sparkSession.createDataFrame(pa.Table.from_pylist(named, to_arrow_schema(schema)), schema)


def _with_chars_before(rows: DataFrame, group: str, part: Column, order: list[str]) -> DataFrame:
    """Adds ``_before``: the characters of all earlier rows of the group, by ``part`` and then ``order``."""
    rows = rows.withColumn("_part", part)
    parts = rows.groupBy(group, "_part").agg(F.sum("chars").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    earlier = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    in_part = rows.withColumn("_in_part", F.coalesce(F.sum("chars").over(earlier), F.lit(0)))
    return in_part.join(bases, [group, "_part"]).withColumn("_before", F.col("_base") + F.col("_in_part")).drop("_part", "_base", "_in_part")


def mixed(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    flatten: float = 0.5,
    slots: int = SLOTS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``doc_id, source, chars, pool, block, phase, slot``: the place of every row of ``docs`` in the mixture.

    ``weights`` maps sources to positive target shares; all other sources
    share what is left by their volumes.  Without it a source's target is its volume to the
    power ``flatten``, which gives small sources more than their part.  Read
    in order of ``slot``, all sources keep to their targets until one ends;
    no row is left out or repeated.

    A row belongs to the block in which its text begins; an empty or null
    text counts as one character.  Rows without a source count as one source;
    it and sources too small for a slot form one pool, in which each keeps to
    its own target.  Within a source the order is that of a
    hash of the id, so repeated rows are neighbours.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("give weights above 0")
    sizes = checkpointed(
        docs.select(
            F.col("doc_id"),
            F.col("source").cast("string"),
            F.greatest(F.coalesce(F.length(F.col("text").cast("string")), F.lit(1)), F.lit(1)).cast("long").alias("chars"),
        )
    )
    # The empty key is that of no source.
    keyed = sizes.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    volumes = checkpointed(keyed.groupBy("key").agg(F.sum("chars").alias("volume")))
    targets = checkpointed(source_targets(volumes, weights, flatten, slots))
    pools = targets.groupBy("pool").agg(
        F.sum("volume").alias("volume"), F.sum("target").alias("target"), F.max(F.col("volume") / F.col("target")).alias("_last_due")
    )
    plan = checkpointed(_plan(pools, slots, block_chars))
    order = ["_order", "doc_id", "chars"]
    of_source = targets.join(pools.select("pool", "_last_due"), "pool").drop("volume")
    # A narrow row for each source; dealing the texts by source instead would put a whole one into one task.
    rows = keyed.join(F.broadcast(of_source), "key").withColumn("_order", F.xxhash64("doc_id"))
    in_source = _with_chars_before(rows, "key", F.pmod("_order", F.lit(PARTS)), order)
    due = in_source.withColumn("_due", (F.col("_before") + F.col("chars")) / F.col("target"))
    in_pool = _with_chars_before(due, "pool", F.floor(F.col("_due") / F.col("_last_due") * PARTS), ["_due", *order])
    placed = in_pool.withColumn("block", F.floor(F.col("_before") / block_chars))
    timed = placed.join(block_slots(plan, slots), ["pool", "block"])
    return timed.select("doc_id", "source", "chars", "pool", "block", "phase", "slot")


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs``, all rows once, sorted by their slot in the mixture; options as for :func:`mixed`."""
    slots = mixed(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.min("slot").alias("_slot"))
    # The whole row in one column, whatever the names of its own.
    rows = docs.select(F.struct("*").alias("_row"))
    placed = rows.join(slots, F.col("_row.doc_id").eqNullSafe(F.col("_id")), "left")
    return placed.orderBy("_slot", F.xxhash64("_id"), "_id").select("_row.*")
