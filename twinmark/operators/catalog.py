"""Row-level operators over the product catalog.

All of these are narrow (no shuffle): projections and filters that Catalyst
pushes into the Parquet scan (``deleted_at IS NULL`` and the ``created_at``
range filters appear as ``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark.functions import keys
from twinmark.functions.business_time import midnight, ntz_literal, to_date


def with_key(products: DataFrame, require_marker: bool = False) -> DataFrame:
    """``products`` plus its ``group_title`` match key."""
    return products.withColumn("group_title", keys.match_key(require_marker=require_marker))


def tag_codes(products: DataFrame) -> DataFrame:
    """``(id, code)``: the code each product's tags carry, not upper-cased."""
    return products.select("id", keys.tag_code().alias("code"))


def match_keys(products: DataFrame) -> DataFrame:
    """``(id, group_title)`` for every product; NULL when a key part is NULL."""
    return products.select("id", keys.match_key().alias("group_title"))


def live(products: DataFrame) -> DataFrame:
    """Products not soft-deleted (``deleted_at IS NULL``), whatever their ``created_at``."""
    return products.where(F.col("deleted_at").isNull())


def created_before(products: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Rows created strictly before midnight of ``cutoff``; NULL ``created_at`` is out."""
    return products.where(F.col("created_at") < midnight(cutoff))


def created_in_window(products: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows with ``start 00:00 <= created_at < end 00:00`` (half-open)."""
    c = F.col("created_at")
    return products.where((c >= midnight(start)) & (c < midnight(end)))


def new_in_window(products: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Rows created on the business day before ``run_date``: the daily run's new rows."""
    d = to_date(run_date)
    return created_in_window(products, d - dt.timedelta(days=1), d)


def live_products(products: DataFrame) -> DataFrame:
    """``(id, external_id, created_at, group_title)`` of live products."""
    return with_key(live(products)).select("id", "external_id", "created_at", "group_title")


def live_created_before(products: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """``(id, created_at, group_title)`` of live products created before ``cutoff``."""
    return with_key(created_before(live(products), cutoff)).select("id", "created_at", "group_title")


def new_products(products: DataFrame, run_date: str | dt.date) -> DataFrame:
    """``(id, external_id, created_at, group_title)`` of live products new on ``run_date - 1``."""
    rows = new_in_window(live(products), run_date)
    return with_key(rows).select("id", "external_id", "created_at", "group_title")


def member_projection(products: DataFrame) -> DataFrame:
    """``(group_title, product_id, external_id)`` of live products with a non-NULL key."""
    return (
        with_key(live(products))
        .where(F.col("group_title").isNotNull())
        .select("group_title", F.col("id").alias("product_id"), "external_id")
    )


def catalog_as_of(products: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """The catalog as a run at wall-clock ``run_ts`` saw it.

    Rows created after ``run_ts`` (or with NULL ``created_at``) are not yet
    listed; a ``deleted_at`` later than ``run_ts`` had not happened yet.
    """
    ts = ntz_literal(run_ts)
    return products.where(F.col("created_at") <= ts).withColumn(
        "deleted_at", F.when(F.col("deleted_at") <= ts, F.col("deleted_at"))
    )
