"""Profiles of the live catalog: group sizes, hot keys, daily arrivals, twins.

Each profile starts from one aggregation by key (partial aggregation on the
map side) and works on that per-key table afterwards, which has one row per
key however skewed the rows are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinmark.operators import catalog, detect, quality, skew

# Quantiles reported for duplicate group sizes.
SIZE_QUANTILES = [0.5, 0.9, 0.99, 1.0]


def key_sizes(products: DataFrame) -> DataFrame:
    """``(group_title, size)``: live products per non-NULL key, any creation date."""
    return detect.live_keyed(products).groupBy("group_title").agg(F.count(F.lit(1)).alias("size"))


def group_size_histogram(products: DataFrame) -> DataFrame:
    """``(size, keys, products)``: how many keys have each group size of at least 2."""
    return (
        key_sizes(products)
        .where(F.col("size") >= 2)
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("keys"))
        .select("size", "keys", (F.col("keys") * F.col("size")).alias("products"))
    )


def top_duplicate_keys(products: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, group_title, n)``: the ``k`` keys with the most live products, ties by title.

    ``orderBy().limit(k)`` plans as a per-partition top-k; only ``k`` rows per
    partition reach the final merge, and the rank is numbered over those.
    """
    sizes = key_sizes(products).withColumnRenamed("size", "n")
    order = [F.desc("n"), F.asc("group_title")]
    top = sizes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "group_title", "n"
    )


def daily_new_product_counts(products: DataFrame) -> DataFrame:
    """``(day, created, live, duplicated)`` per calendar day of ``created_at``."""
    day = F.to_date(F.col("created_at"))
    per_day = (
        products.where(F.col("created_at").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("created"),
            F.count_if(F.col("deleted_at").isNull()).alias("live"),
        )
    )
    dup = (
        quality.duplicated_live(products)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.to_date(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("duplicated"))
    )
    return per_day.join(dup, "day", "left").select(
        "day", "created", "live", F.coalesce(F.col("duplicated"), F.lit(0)).alias("duplicated")
    )


def category_duplicate_summary(products: DataFrame) -> DataFrame:
    """``(category_key, products, groups, in_groups)`` per upper-cased category.

    ``groups`` counts the distinct keys of the category that at least two live
    products carry; ``in_groups`` the category's products under such keys.
    """
    keyed = catalog.with_key(catalog.live(products)).where(F.col("group_title").isNotNull())
    per_pair = keyed.groupBy(F.upper(F.col("category")).alias("category_key"), "group_title").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_key = per_pair.groupBy("group_title").agg(F.sum("c").alias("key_total"))
    joined = per_pair.join(per_key, "group_title")
    in_group = F.col("key_total") >= 2
    return joined.groupBy("category_key").agg(
        F.sum("c").cast("long").alias("products"),
        F.count_if(in_group).alias("groups"),
        F.coalesce(F.sum(F.when(in_group, F.col("c"))), F.lit(0)).cast("long").alias("in_groups"),
    )


def external_id_twins(products: DataFrame) -> DataFrame:
    """``(external_id, products, keys, null_keys)``: external ids shared by live products."""
    rows = catalog.with_key(catalog.live(products)).where(F.col("external_id").isNotNull())
    per_key = rows.groupBy("external_id", "group_title").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_key.groupBy("external_id")
        .agg(
            F.sum("c").cast("long").alias("products"),
            F.count("group_title").alias("keys"),
            F.coalesce(F.sum(F.when(F.col("group_title").isNull(), F.col("c"))), F.lit(0))
            .cast("long")
            .alias("null_keys"),
        )
        .where(F.col("products") >= 2)
    )


def new_product_twins(
    products: DataFrame, run_date: str | dt.date, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """``(id, group_title, twins, earliest_twin)`` for each new product with a key.

    ``twins`` counts the other live products with the same key and
    ``earliest_twin`` is the smallest of their ids. Per key, the count and the
    smallest id come from one aggregation; the second-smallest id is only
    needed for keys whose smallest id is itself a new product, and is found by
    a second aggregation over those keys' rows (salted semi join).
    """
    keyed = detect.live_keyed(products)
    per_key = keyed.groupBy("group_title").agg(
        F.count(F.lit(1)).alias("n_all"), F.min("id").alias("min1")
    )
    new = catalog.new_products(products, run_date).where(F.col("group_title").isNotNull())
    new_counts = new.groupBy("group_title").agg(F.count(F.lit(1)).alias("_n"))
    hot_new = skew.hot_key_salts(new_counts, "group_title", "_n", rows_per_task=rows_per_task)
    with_key = skew.salted_join(new.select("id", "group_title"), per_key, "group_title", hot_new, "id")
    needs_second = with_key.where(F.col("id") == F.col("min1")).select("group_title", "min1")
    hot_all = skew.hot_key_salts(per_key, "group_title", "n_all", rows_per_task=rows_per_task)
    second = (
        skew.salted_join(keyed, needs_second, "group_title", hot_all, "id", "inner")
        .where(F.col("id") != F.col("min1"))
        .groupBy("group_title")
        .agg(F.min("id").alias("min2"))
    )
    earliest = F.when(F.col("id") != F.col("min1"), F.col("min1")).otherwise(F.col("min2"))
    return with_key.join(second, "group_title", "left").select(
        "id", "group_title", (F.col("n_all") - 1).alias("twins"), earliest.alias("earliest_twin")
    )


def approx_distinct_keys(products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(month, distinct_keys)``: HyperLogLog++ estimate of distinct keys per creation month."""
    rows = detect.live_keyed(products).where(F.col("created_at").isNotNull())
    return rows.groupBy(F.trunc(F.col("created_at"), "month").alias("month")).agg(
        F.approx_count_distinct("group_title", rsd).cast("double").alias("distinct_keys")
    )


def approx_group_size_quantiles(products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(q, size)``: approximate quantiles of duplicate group sizes; q = 1.0 is the exact maximum."""
    sizes = key_sizes(products).where(F.col("size") >= 2)
    qs = [q for q in SIZE_QUANTILES if q < 1.0]
    summary = sizes.agg(
        F.percentile_approx("size", qs, accuracy).alias("_approx"),
        F.max("size").alias("_max"),
    )
    values = F.concat(F.col("_approx"), F.array(F.col("_max")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in SIZE_QUANTILES]).alias("q"), values.alias("size"))
    return (
        summary.where(F.col("_max").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("q").cast("double"), F.col("size").cast("long"))
    )


def approx_hot_keys(products: DataFrame, share: float = 0.01) -> DataFrame:
    """``(group_title, n_estimate)``: keys holding at least about ``share`` of live keyed products.

    Counts come from one partially aggregated pass; the cut-off sits at three
    quarters of ``share``, inside the band between keys that must be reported
    and keys that must not be.
    """
    sizes = key_sizes(products)
    total = sizes.agg(F.sum("size")).scalar()
    return sizes.where(F.col("size") >= F.lit(0.75 * share) * total).select(
        "group_title", F.col("size").cast("double").alias("n_estimate")
    )
