"""Jobs profiling the live catalog: group sizes, hot keys, daily arrivals, twins, clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from twinmark.jobs import DEFAULT_BACKLOG_FIRST, DEFAULT_BACKLOG_LAST, DEFAULT_RUN_DATE, DEFAULT_TOP_K
from twinmark.operators import backlog, clusters, near_codes, profile
from twinmark.sources import tables


def group_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of duplicate group sizes in the live catalog."""
    return profile.group_size_histogram(tables.read_products(spark, tables_dir))


def top_duplicate_keys(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` keys held by the most live products."""
    return profile.top_duplicate_keys(tables.read_products(spark, tables_dir), k)


def daily_new_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day: products created, still live, and live with a duplicated key."""
    return profile.daily_new_product_counts(tables.read_products(spark, tables_dir))


def category_duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: live keyed products, duplicated keys and products in them."""
    return profile.category_duplicate_summary(tables.read_products(spark, tables_dir))


def external_id_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External ids shared by live products, and how many keys those products carry."""
    return profile.external_id_twins(tables.read_products(spark, tables_dir))


def new_product_twins(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Daily review list: each new product, its live twins and the earliest of them."""
    return profile.new_product_twins(tables.read_products(spark, tables_dir), run_date)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per creation month, for capacity planning."""
    return profile.approx_distinct_keys(tables.read_products(spark, tables_dir))


def approx_group_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of duplicate group size."""
    return profile.approx_group_size_quantiles(tables.read_products(spark, tables_dir))


def near_code_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely duplicates whose codes differ by stray spaces or one character."""
    return near_codes.near_code_twins(tables.read_products(spark, tables_dir))


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding about one percent or more of the live keyed products."""
    return profile.approx_hot_keys(tables.read_products(spark, tables_dir))


def product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitive merge clusters over shared stored suggestions and shared live keys."""
    return clusters.product_clusters(
        tables.read_products(spark, tables_dir), tables.read_members(spark, tables_dir)
    )


def duplicate_backlog(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = DEFAULT_BACKLOG_FIRST,
    last: dt.date = DEFAULT_BACKLOG_LAST,
) -> DataFrame:
    """Per day, the duplicates the live catalog held and how many of their groups had been suggested."""
    return backlog.duplicate_backlog(
        tables.read_products(spark, tables_dir), tables.read_headers(spark, tables_dir), first, last
    )
