"""Jobs over the catalog: match keys, selected duplicate keys and daily key selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark.jobs import DEFAULT_AS_OF, DEFAULT_RUN_DATE
from twinmark.operators import catalog, detect, ids, incremental
from twinmark.plans import suggest
from twinmark.sources import tables


def tag_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product code carried by each product's tags (first part of the match key)."""
    return catalog.tag_codes(tables.read_products(spark, tables_dir))


def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's match key ``UPPER(code)-UPPER(category)-gender``."""
    return catalog.match_keys(tables.read_products(spark, tables_dir))


def live_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products not soft-deleted, with their match key."""
    return catalog.live_products(tables.read_products(spark, tables_dir))


def created_before(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Live products created strictly before midnight of ``cutoff``."""
    return catalog.live_created_before(tables.read_products(spark, tables_dir), cutoff)


def new_products(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Live products created on the day before ``run_date``: the daily run's new rows."""
    return catalog.new_products(tables.read_products(spark, tables_dir), run_date)


def member_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, product id and external id of every live product with a non-NULL key."""
    return catalog.member_projection(tables.read_products(spark, tables_dir))


def catalog_as_of(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The catalog as a run at ``run_ts`` saw it, for re-running past days."""
    return catalog.catalog_as_of(tables.read_products(spark, tables_dir), run_ts)


def key_counts(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Live products per match key created before ``run_date``, NULL keys as one group."""
    return detect.key_counts(tables.read_products(spark, tables_dir), run_date)


def duplicate_keys(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Keys of at least two live products created before ``run_date`` (the bootstrap's keys)."""
    return detect.duplicate_keys(tables.read_products(spark, tables_dir), run_date)


def duplicate_members(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Every live product whose key is selected, with no date bound on the members."""
    return detect.duplicate_members(tables.read_products(spark, tables_dir), run_date)


def nested_groups(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Each selected group as one row holding its sorted member records."""
    return detect.nested_groups(tables.read_products(spark, tables_dir), run_date)


def strict_marker_keys(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Duplicate keys when only tags with the exact code marker give a code."""
    return detect.strict_marker_keys(tables.read_products(spark, tables_dir), run_date)


def collated_keys(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Duplicate keys matched ignoring case and accents."""
    return detect.collated_keys(tables.read_products(spark, tables_dir), run_date)


def unmarked_products(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Live products created before the daily window that no member row lists."""
    return incremental.unmarked_products(
        tables.read_products(spark, tables_dir), tables.read_members(spark, tables_dir), run_date
    )


def unmarked_products_not_in(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Unmarked products under SQL ``NOT IN`` semantics (empty if a member id is NULL)."""
    return incremental.unmarked_products_not_in(
        tables.read_products(spark, tables_dir), tables.read_members(spark, tables_dir), run_date
    )


def new_and_unmarked_keys(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Daily branch A: keys seen twice among new and old unmarked products."""
    return incremental.new_and_unmarked_keys(
        tables.read_products(spark, tables_dir), tables.read_members(spark, tables_dir), run_date
    )


def new_and_merged_keys(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Daily branch B: keys seen twice among new products and stored header titles."""
    return incremental.new_and_merged_keys(
        tables.read_products(spark, tables_dir), tables.read_headers(spark, tables_dir), run_date
    )


def daily_keys(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """The daily run's selected keys with the branch that found them."""
    return incremental.daily_keys(
        tables.read_products(spark, tables_dir),
        tables.read_headers(spark, tables_dir),
        tables.read_members(spark, tables_dir),
        run_date,
    )


def assign_header_ids(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Consecutive new header ids for the bootstrap's keys, after the largest stored id."""
    keys = duplicate_keys(spark, tables_dir, run_date).select(F.col("group_title").alias("title"))
    base = ids.next_id_base(tables.read_headers(spark, tables_dir))
    return ids.assign_consecutive_ids(keys, "title", base).select("id", "title")


def attach_header_ids(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Each member row of a bootstrap run with the id of the header written for its title."""
    planned = suggest.plan_bootstrap(
        tables.read_products(spark, tables_dir), tables.read_headers(spark, tables_dir), run_date
    )
    return planned.members.select(
        "product_duplicate_id", F.col("title").alias("group_title"), "product_id", "external_id"
    )
