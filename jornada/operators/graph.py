"""Graph operators as iterative Spark jobs.

Each round is a join plus an aggregate over the whole edge set; the driver
only reads one count per round to decide whether to stop.  Every round's
state is checkpointed to the session's checkpoint folder, which cuts the
lineage (a plan that grows with each round) and lets a lost executor recompute
from the last checkpoint instead of from the first round.  All joins are merge
joins: a broadcast would take the labels through the driver in every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def follow_links(nodes: DataFrame, node: str = "id", nxt: str = "nxt") -> DataFrame:
    """Walk ``node -> nxt`` links to where each walk stops.

    ``nodes`` has one row per node.  A walk stops at a node whose link is
    NULL (the node is its own end, 0 links) or at a link target that is not a
    node (that target is the end).  Pointer doubling halves the remaining
    walk each round, so ``log2(n)`` rounds suffice for any walk that ends;
    nodes still walking after that are on, or lead into, a cycle.

    Returns ``node, end_id, depth, cyclic``; ``end_id`` and ``depth`` are NULL
    for cyclic walks.
    """
    known = nodes.select(F.col(node).alias("__k")).distinct().withColumn("__known", F.lit(True)).hint("merge")
    s = nodes.select(F.col(node).alias("n"), F.col(nxt).alias("p")).join(
        known, F.col("p") == F.col("__k"), "left"
    )
    state = s.select(
        "n",
        F.when(F.col("p").isNull() | F.col("__known").isNull(), F.lit(None).cast("bigint"))
        .otherwise(F.col("p")).alias("ptr"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("p").isNull(), F.col("n")).when(F.col("__known").isNull(), F.col("p"))
        .otherwise(F.lit(None).cast("bigint")).alias("root"),
        (F.col("p").isNull() | F.col("__known").isNull()).alias("done"),
    )
    state = _cut(state)
    total = state.count()
    rounds = int(math.ceil(math.log2(total + 1))) + 1 if total else 0
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        look = state.select(
            F.col("n").alias("q"), F.col("ptr").alias("q_ptr"), F.col("dist").alias("q_dist"),
            F.col("root").alias("q_root"), F.col("done").alias("q_done"),
        ).hint("merge")
        pending = state.where(~F.col("done")).join(look, F.col("ptr") == F.col("q"), "inner")
        stepped = pending.select(
            "n",
            F.when(F.col("q_done"), F.lit(None).cast("bigint")).otherwise(F.col("q_ptr")).alias("ptr"),
            (F.col("dist") + F.col("q_dist")).alias("dist"),
            F.when(F.col("q_done"), F.col("q_root")).otherwise(F.lit(None).cast("bigint")).alias("root"),
            F.col("q_done").alias("done"),
        )
        state = _cut(state.where(F.col("done")).unionByName(stepped))
    return state.select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("root")).alias("end_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("done")).alias("cyclic"),
    )


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Connected components of nodes that share a group.

    ``nodes`` has a ``node`` column; ``memberships`` pairs ``node`` with a
    ``grp`` value (one row per node and group it belongs to).  Two nodes are
    linked when they share a group.  Instead of emitting all pairs within a
    group (quadratic in a large group), labels flow node -> group -> node: a
    group takes the least label of its members, a node the least label of its
    groups.  Each round is two partial aggregates, so a group holding a large
    share of the nodes costs no more than its size.  Stops when no label
    changes; the label is the least node id of the component.

    Returns ``node, component, size``.
    """
    m = memberships.select("node", "grp").distinct()
    m = _cut(m)
    label = _cut(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        glabel = m.join(label.hint("merge"), "node").groupBy("grp").agg(F.min("label").alias("glabel"))
        best = m.join(glabel.hint("merge"), "grp").groupBy("node").agg(F.min("glabel").alias("cand"))
        new = label.join(best.hint("merge"), "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
            (F.col("cand") < F.col("label")).alias("__changed"),
        )
        new = _cut(new)
        changed = new.where(F.col("__changed")).limit(1).count()
        label = new.drop("__changed")
        if changed == 0:
            break
    sizes = label.groupBy("label").agg(F.count("*").alias("size"))
    return label.join(sizes.hint("merge"), "label").select("node", F.col("label").alias("component"), "size")


def reachable(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All ``(src, dst)`` pairs joined by one or more edges, with the fewest edges.

    Breadth-first: each round extends the newest pairs by one edge and keeps
    only pairs not seen before, so it stops after the longest shortest path
    and terminates on cycles.
    """
    e = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    seen = _cut(e.withColumn("distance", F.lit(1)))
    frontier = seen
    step = 1
    while True:
        step += 1
        nxt = (
            frontier.select("a", F.col("b").alias("m"))
            .join(e.select(F.col("a").alias("m"), F.col("b").alias("b")).hint("merge"), "m")
            .select("a", "b")
            .distinct()
            .join(seen.select("a", "b").hint("merge"), ["a", "b"], "left_anti")
            .withColumn("distance", F.lit(step))
        )
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            break
        seen = _cut(seen.unionByName(nxt))
        frontier = nxt
    return seen.select(F.col("a").alias(src), F.col("b").alias(dst), F.col("distance").cast("int"))
