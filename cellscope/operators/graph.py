"""Graph algorithms on edge lists, as iterative DataFrame jobs.

Nothing here assumes that a graph fits one machine: each iteration is a join
and an aggregate over the edge list, and a reliable checkpoint in the shared
folder cuts the lineage and bounds the work lost with an executor.  Only
scalars (a change count, a modularity) go to the driver.  No algorithm stops
at a fixed number of rounds: each ends when its result is reached.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.sources.workspace import checkpointed


def undirected_weights(hops: DataFrame) -> DataFrame:
    """Hops between two different stations, both directions and all positions together: ``a < b, weight``."""
    return (
        hops.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def directed_weights(hops: DataFrame) -> DataFrame:
    """Hops from ``src`` to a different ``dst``, all positions together."""
    return (
        hops.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    cols = [c for c in edges.columns if c not in ("a", "b")]
    return edges.select(F.col("a").alias("v"), F.col("b").alias("u"), *cols).unionByName(
        edges.select(F.col("b").alias("v"), F.col("a").alias("u"), *cols)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex of an undirected edge list ``a, b``: the smallest vertex id reachable.

    Minimum-label propagation with pointer jumping (a vertex also adopts its
    label's label), which halves distances each round on long paths.  Labels
    only ever fall, so the rounds end when none does.
    """
    adj = checkpointed(_both_directions(edges.select("a", "b")))
    labels = checkpointed(adj.groupBy("v").agg(F.least(F.col("v"), F.min("u")).alias("label")))
    changed = True
    while changed:
        from_neighbours = adj.join(labels.withColumnRenamed("v", "u"), "u").select("v", "label", F.lit(None).alias("old"))
        # The label before travels along, so that seeing whether any fell needs no join.
        both = from_neighbours.unionByName(labels.withColumn("old", F.col("label")))
        best = both.groupBy("v").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        hop = best.select(F.col("v").alias("label"), F.col("label").alias("_via"))
        jumped = best.join(hop, "label", "left").select("v", F.least(F.col("label"), F.col("_via")).alias("label"), "old")
        moved = checkpointed(jumped)
        labels, changed = moved.select("v", "label"), not moved.where("label < old").isEmpty()
    return labels


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-7, checkpoint_every: int = 10
) -> DataFrame:
    """Weighted PageRank with uniform teleport; ranks sum to 1.

    ``nodes`` has column ``v``; ``edges`` has ``src, dst, weight``.  A vertex
    passes ``damping`` of its rank along its out-edges in proportion to
    weight; the rank of vertices without out-edges is spread over all
    vertices.

    That spread adds the same amount to every vertex, so it only scales the
    solution of ``x = 1 + damping * (what flows in)``, which is iterated here
    and scaled to sum 1 at the end.  From ``x = 1`` the part still missing
    after k rounds is at most ``damping ** k`` of the whole, which gives the
    number of rounds for a relative error of ``rel_tol`` in the smallest rank.
    """
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = checkpointed(
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    nodes = checkpointed(nodes.select("v").distinct())
    n = max(nodes.count(), 1)
    ranks = nodes.withColumn("rank", F.lit(1.0))
    # Every x is 1 at least and all together n / (1 - damping) at most.
    rounds = math.ceil(math.log(rel_tol * (1 - damping) / n) / math.log(damping))
    for i in range(1, rounds + 1):
        flow = transitions.join(ranks.withColumnRenamed("v", "dst_of"), F.col("src") == F.col("dst_of"))
        passed = flow.groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        ranks = nodes.join(passed, "v", "left").select(
            "v", (F.lit(1.0) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
        )
        if i % checkpoint_every == 0 or i == rounds:
            ranks = checkpointed(ranks)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.withColumn("rank", F.col("rank") / F.lit(total))


def modularity(adj: DataFrame, labels: DataFrame) -> float:
    """Share of edge weight inside communities, less what the vertices' weights alone would give."""
    own = adj.join(labels, "v").join(labels.toDF("u", "_other"), "u")
    per = own.groupBy("label").agg(
        F.sum("weight").alias("degree"), F.sum(F.when(F.col("label") == F.col("_other"), F.col("weight"))).alias("inside")
    )
    total = F.sum("degree")
    row = per.agg((F.sum("inside") / total - F.sum(F.col("degree") * F.col("degree")) / (total * total))).first()
    return row[0] or 0.0


def _moved(adj: DataFrame, degrees: DataFrame, total: float, labels: DataFrame, part: int, parts: int) -> DataFrame:
    """Labels after the vertices of one part have gone where their modularity gain is largest, if anywhere."""
    volumes = labels.join(degrees, "v").groupBy("label").agg(F.sum("degree").alias("volume"))
    ties = adj.join(labels.toDF("u", "label"), "u").groupBy("v", "label").agg(F.sum("weight").alias("tie"))
    here = labels.select("v", "label").withColumn("tie", F.lit(0))
    options = ties.unionByName(here).groupBy("v", "label").agg(F.sum("tie").alias("tie"))
    scored = (
        options.join(volumes, "label")
        .join(degrees, "v")
        .join(labels.toDF("v", "_now"), "v")
        .withColumn("_stays", F.col("label") == F.col("_now"))
        .withColumn("volume", F.col("volume") - F.when(F.col("_stays"), F.col("degree")).otherwise(0))
        .withColumn("gain", F.col("tie") - F.col("degree") * F.col("volume") / F.lit(total))
    )
    pick = Window.partitionBy("v").orderBy(F.desc("gain"), F.desc("_stays"), "label")
    best = scored.withColumn("_r", F.row_number().over(pick)).where("_r = 1")
    # The hash takes in the round, so neighbours don't always move at once.
    moves = F.pmod(F.xxhash64("v", F.lit(part // parts)), F.lit(parts)) == part % parts
    return best.select("v", F.when(moves, F.col("label")).otherwise(F.col("_now")).alias("label"))


def communities(edges: DataFrame, parts: int = 4) -> DataFrame:
    """Communities of an undirected edge list ``a, b, weight`` by modularity: ``v, label``.

    Every vertex starts on its own.  In each round a quarter of the vertices
    move to the neighbouring community that raises modularity most.  When
    no part can raise the total any more, communities become the vertices of a smaller
    graph and the same moves go on there.  A round counts only if total
    modularity rises by more than rounding, so the search ends by itself.  A
    community's label is its smallest vertex.
    """
    adj = checkpointed(_both_directions(edges.select("a", "b", "weight")))
    members = checkpointed(adj.select("v").distinct().withColumn("label", F.col("v")))
    level = adj
    while True:
        degrees = checkpointed(level.groupBy("v").agg(F.sum("weight").alias("degree")))
        total = degrees.agg(F.sum("degree")).first()[0]
        if not total:
            return members
        labels = checkpointed(degrees.select("v", F.col("v").alias("label")))
        first = score = modularity(level, labels)
        step = quiet = 0
        while quiet < parts:
            moved = checkpointed(_moved(level, degrees, float(total), labels, step, parts))
            new = modularity(level, moved)
            if new > score + 1e-9:
                labels, score, quiet = moved, new, 0
            else:
                quiet += 1
            step += 1
        if score <= first + 1e-9:
            return members
        smallest = labels.groupBy("label").agg(F.min("v").alias("_name"))
        labels = checkpointed(labels.join(smallest, "label").select("v", F.col("_name").alias("label")))
        members = checkpointed(members.toDF("_v", "v").join(labels, "v").select(F.col("_v").alias("v"), "label"))
        level = checkpointed(
            level.join(labels, "v").join(labels.toDF("u", "_other"), "u")
            .groupBy(F.col("label").alias("v"), F.col("_other").alias("u")).agg(F.sum("weight").alias("weight"))
        )


def shortest_distances(edges: DataFrame, source: DataFrame) -> DataFrame:
    """``v, distance`` of every vertex that directed ``src, dst, length`` edges reach from the vertices ``v`` of ``source``.

    Each round follows the edges of those vertices alone whose distance fell in
    the one before, so the rounds end when no path gets shorter.  Lengths must
    not be negative.
    """
    edges = checkpointed(edges.groupBy("src", "dst").agg(F.min("length").alias("length")))
    known = front = checkpointed(source.select("v", F.lit(0.0).alias("distance")).distinct())
    while not front.isEmpty():
        onward = front.join(edges, F.col("v") == F.col("src")).select(F.col("dst").alias("v"), (F.col("distance") + F.col("length")).alias("_new"))
        best = onward.groupBy("v").agg(F.min("_new").alias("_new"))
        moved = known.join(best, "v", "full").withColumn("_fell", F.col("_new") < F.coalesce("distance", F.lit(math.inf)))
        both = checkpointed(moved.select("v", F.when(F.col("_fell"), F.col("_new")).otherwise(F.col("distance")).alias("distance"), "_fell"))
        known, front = both.drop("_fell"), both.where("_fell").drop("_fell")
    return known
