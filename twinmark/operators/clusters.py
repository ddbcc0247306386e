"""Transitive merge clusters: connected components over shared suggestions and keys.

Products are linked when they are listed under the same header or carry the
same live match key. Instead of emitting every pair inside a group (quadratic
in the hot key), the graph is kept bipartite: product nodes and group nodes,
one membership row per (product, group).

Only products that sit in two or more groups ("connectors") can join groups
together. Every group is represented by the smallest product id it holds, and
each connector links to the representatives of its groups. The connected
components of these links label the groups, and each product takes the label
of its group: the smallest product id of its component. The graph follows the
number of connectors, not the catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark import session
from twinmark.operators import components, detect, skew


def memberships(products: DataFrame, members: DataFrame) -> DataFrame:
    """``(node, grp)``: products under a header id, and live products under their key."""
    by_header = (
        members.where(F.col("product_id").isNotNull())
        .select(
            F.col("product_id").alias("node"),
            F.concat(F.lit("h:"), F.col("product_duplicate_id").cast("string")).alias("grp"),
        )
        .distinct()
    )
    by_key = detect.live_keyed(products).select(
        F.col("id").alias("node"), F.concat(F.lit("k:"), F.col("group_title")).alias("grp")
    )
    return by_header.unionByName(by_key)


def _min_label(
    rows: DataFrame, labels: DataFrame, key: str, out_key: str, hot: DataFrame, row_id: str
) -> DataFrame:
    """Smallest ``label`` reaching each ``out_key`` through ``rows`` (salted on ``key``)."""
    joined = skew.salted_join(rows, labels, key, hot, row_id, "inner")
    return joined.groupBy(out_key).agg(F.min("label").alias("label"))


def connected_labels(
    links: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """``(node, label)``: smallest node id of each node's component, for nodes in groups of two or more."""
    session.checkpoint_root(links.sparkSession)
    sizes = links.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("gmin"))
    hot = skew.hot_key_salts(sizes, "grp", "n", rows_per_task=rows_per_task).checkpoint()
    shared = sizes.where(F.col("n") >= 2)
    linked = skew.salted_join(links, shared.select("grp"), "grp", hot, "node", "left_semi").checkpoint()
    degree = linked.groupBy("node").agg(F.count(F.lit(1)).alias("deg"))
    connectors = linked.join(degree.where(F.col("deg") >= 2).select("node"), "node", "left_semi")
    links = skew.salted_join(connectors, shared.select("grp", "gmin"), "grp", hot, "node", "inner")
    joined = components.connected_components(links.select("node", "gmin"), rows_per_task)
    final_groups = shared.join(joined, shared["gmin"] == joined["node"], "left").select(
        "grp", F.coalesce("component", "gmin").alias("label")
    )
    labels = _min_label(linked, final_groups, "grp", "node", hot, "node")
    return labels


def product_clusters(
    products: DataFrame, members: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """``(product_id, cluster_id, cluster_size)`` for products in components of two or more."""
    labels = connected_labels(memberships(products, members), rows_per_task)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    hot = skew.hot_key_salts(sizes, "label", "cluster_size", rows_per_task=rows_per_task)
    joined = skew.salted_join(labels, sizes, "label", hot, "node", "inner")
    return joined.where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("product_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
