"""Connected components of a large graph by alternating star steps.

Every round rewires the edges twice. The large-star step links each node's
larger neighbours to its smallest neighbour, the small-star step does the same
with the smaller ones. Components shrink to stars around their smallest node in
a number of rounds that grows with the logarithm of the longest path, not with
its length. Each round is checkpointed, which cuts the lineage.

The smallest neighbour of every node comes from a partially aggregated minimum
and is joined back with hot nodes salted, so no task holds all neighbours of a
node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark import session
from twinmark.operators import skew


def _star(edges: DataFrame, large: bool, rows_per_task: int) -> DataFrame:
    """Rewire ``(a, b)`` edges with ``a > b``; the result has the same form."""
    down = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    near = down.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))) if large else down
    least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count(F.lit(1)).alias("n"))
    hot = skew.hot_key_salts(least, "u", "n", rows_per_task=rows_per_task)
    moved = skew.salted_join(near.where("v > u") if large else near, least.select("u", "m"), "u", hot, "v", "inner")
    linked = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        linked = linked.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(
    edges: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK, max_rounds: int = 100
) -> DataFrame:
    """``(node, component)``: the smallest node reachable from every linked node.

    ``edges`` holds two columns of one orderable type. Self-links, repeated
    links and links with a null end have no effect; nodes without a link to
    another node are not listed.
    """
    session.checkpoint_root(edges.sparkSession)
    left, right = (F.col(c) for c in edges.columns[:2])
    now = (
        edges.where(left != right)
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    for _ in range(max_rounds):
        before, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        now = _star(_star(now, True, rows_per_task), False, rows_per_task).checkpoint()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
