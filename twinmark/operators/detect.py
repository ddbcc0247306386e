"""Duplicate detection: key counts, selected keys and their member rows.

The write path stays flat: one aggregation by key (partial aggregation on the
map side, so a hot key costs one row per map task in the shuffle), then one
salted join back to the live rows. Only :func:`nested_groups` builds a
per-key array, and it is a view for reviewers, never part of a write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinmark.functions import keys
from twinmark.functions.business_time import midnight
from twinmark.operators import catalog, skew


def key_counts(products: DataFrame, run_date: str | dt.date) -> DataFrame:
    """``(group_title, n)``: live products created before ``run_date`` per key, NULL key included."""
    rows = catalog.created_before(catalog.live(products), run_date)
    return (
        catalog.with_key(rows)
        .groupBy("group_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def live_keyed(products: DataFrame, require_marker: bool = False) -> DataFrame:
    """Live products with a non-NULL key: ``(group_title, id, external_id, created_at)``."""
    return (
        catalog.with_key(catalog.live(products), require_marker=require_marker)
        .where(F.col("group_title").isNotNull())
        .select("group_title", "id", "external_id", "created_at")
    )


def keyed_counts(keyed: DataFrame, run_date: str | dt.date) -> DataFrame:
    """``(group_title, n, n_all)``: rows created before ``run_date`` and all rows, per key.

    ``n`` decides selection; ``n_all`` is the size of the member side of the
    key, which decides whether it needs salting.
    """
    before = F.col("created_at") < midnight(run_date)
    return keyed.groupBy("group_title").agg(
        F.count_if(before).alias("n"),
        F.count(F.lit(1)).alias("n_all"),
    )


def duplicate_keys(
    products: DataFrame, run_date: str | dt.date, require_marker: bool = False
) -> DataFrame:
    """``(group_title, n)``: keys of at least 2 live products created before ``run_date``."""
    keyed = live_keyed(catalog.created_before(products, run_date), require_marker)
    return keyed.groupBy("group_title").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def expand_members(
    keyed: DataFrame,
    selected: DataFrame,
    counts: DataFrame,
    how: str = "left_semi",
    rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Live keyed rows whose key is in ``selected`` (one row per key), hot keys salted.

    ``counts`` carries ``n_all`` per key (see :func:`keyed_counts`). No date
    bound applies to the members: a group may hold rows that did not count
    towards selecting it.
    """
    hot = skew.hot_key_salts(counts, "group_title", "n_all", rows_per_task=rows_per_task)
    return skew.salted_join(keyed, selected, "group_title", hot, "id", how)


def duplicate_members(
    products: DataFrame,
    run_date: str | dt.date,
    rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """``(group_title, product_id, external_id)`` of every live product with a selected key."""
    keyed = live_keyed(products)
    counts = keyed_counts(keyed, run_date)
    selected = counts.where(F.col("n") >= 2).select("group_title")
    members = expand_members(keyed, selected, counts, rows_per_task=rows_per_task)
    return members.select("group_title", F.col("id").alias("product_id"), "external_id")


def nested_groups(products: DataFrame, run_date: str | dt.date) -> DataFrame:
    """``(group_title, size, members)``: each selected group as one row.

    ``members`` is an array of ``(product_id, external_id)`` sorted by
    product id. ``collect_list`` aggregates partially on the map side; the
    final array of a key is one row by definition, so this is a review view
    and never feeds a write.
    """
    members = duplicate_members(products, run_date)
    record = F.struct(F.col("product_id"), F.col("external_id"))
    return members.groupBy("group_title").agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(record)).alias("members"),
    )


def strict_marker_keys(products: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Duplicate keys when only tags carrying the exact marker give a code."""
    return duplicate_keys(products, run_date, require_marker=True)


def collated_keys(products: DataFrame, run_date: str | dt.date) -> DataFrame:
    """``(group_title, n, spellings)``: duplicate keys under case- and accent-insensitive matching.

    Two-level aggregation: exact spellings are counted first (partial
    aggregation), then the per-spelling rows are grouped by the collated key.
    ``group_title`` is the smallest binary spelling in the class.
    """
    rows = catalog.created_before(live_keyed(products), run_date)
    spellings = rows.groupBy("group_title").agg(F.count(F.lit(1)).alias("n"))
    classes = spellings.groupBy(keys.collated("group_title").alias("class_key")).agg(
        F.min(F.col("group_title")).alias("group_title"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return classes.where(F.col("n") >= 2).select("group_title", "n", "spellings")


def canonical_keyed(keyed: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """``keyed`` with each key replaced by its class title under case- and accent-insensitive matching.

    The class title is the smallest binary spelling among the class's keys, and
    each of the ``summed`` columns becomes its total over the class. The rows of a
    class meet in one task, so ``keyed`` should hold one row per key, as
    :func:`keyed_counts` does, however many products carry the key.
    """
    same_class = Window.partitionBy(keys.collated("group_title"))
    totals = {column: F.sum(column).over(same_class) for column in summed}
    return keyed.withColumns({**totals, "group_title": F.min("group_title").over(same_class)})
