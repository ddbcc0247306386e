"""Operators over the stored suggestion state: headers (H) and members (M).

One header of the hot key can list a large share of the catalog, so member
rows are never shuffled on the header id alone. Reports pre-aggregate M by
header id first (partial aggregation, one row per header) and join that to
H; operators that need every pair join with the hot header ids salted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark.functions.business_time import ntz_literal
from twinmark.operators import skew

PDID = "product_duplicate_id"


def member_counts(members: DataFrame) -> DataFrame:
    """``(product_duplicate_id, n_rows, n_products)`` per referenced header id."""
    return members.groupBy(PDID).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("product_id").alias("n_products"),
    )


def with_header_columns(
    rows: DataFrame, headers: DataFrame, row_id: str, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Inner-join member-like ``rows`` to header columns on ``product_duplicate_id``."""
    counts = rows.groupBy(PDID).agg(F.count(F.lit(1)).alias("_n"))
    hot = skew.hot_key_salts(counts, PDID, "_n", rows_per_task=rows_per_task)
    h = headers.select(
        F.col("id").alias(PDID),
        "title",
        F.col("created_at").alias("header_created_at"),
        F.col("updated_at").alias("header_updated_at"),
    )
    return skew.salted_join(rows, h, PDID, hot, row_id, "inner")


def header_member_pairs(
    headers: DataFrame, members: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Every (header, member row) pair; a bag, headers or members without a partner drop out."""
    rows = members.select(
        PDID, "product_id", "external_id", F.col("deleted_at").alias("member_deleted_at"),
        F.col("created_at").alias("member_created_at"),
        F.xxhash64(*[F.col(c) for c in members.columns]).alias("_row"),
    )
    return with_header_columns(rows, headers, "_row", rows_per_task).select(
        F.col(PDID).alias("id"),
        "title",
        "header_created_at",
        "header_updated_at",
        "product_id",
        "external_id",
        "member_deleted_at",
        "member_created_at",
    )


def title_products(
    headers: DataFrame, members: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Distinct ``(title, product_id)`` stored, non-NULL product ids only.

    The join comes first, so only members of the given headers are compared.
    """
    rows = members.where(F.col("product_id").isNotNull()).select(PDID, "product_id")
    joined = with_header_columns(rows, headers, "product_id", rows_per_task)
    return joined.select("title", "product_id").distinct()


def merged_counts(counts: DataFrame) -> DataFrame:
    """:func:`member_counts` of all members from those of parts of them, one part per run for example."""
    return counts.groupBy(PDID).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_products").alias("n_products"))


def _paired_headers(headers: DataFrame, members: DataFrame) -> DataFrame:
    """Headers that have member rows, with their member-row and product counts."""
    return _with_counts(headers, member_counts(members))


def _with_counts(headers: DataFrame, counts: DataFrame) -> DataFrame:
    return headers.join(counts.withColumnRenamed(PDID, "id"), "id", "inner")


def title_member_count(headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(title, n)``: non-NULL member product rows per title over all its headers, repeats kept."""
    return (
        _paired_headers(headers, members)
        .groupBy("title")
        .agg(F.sum("n_products").cast("long").alias("n"))
    )


def title_last_update(headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(title, updated_at)``: newest header update among the title's headers with members."""
    return (
        _paired_headers(headers, members)
        .groupBy("title")
        .agg(F.max("updated_at").alias("updated_at"))
    )


def suggestion_report(headers: DataFrame, members: DataFrame) -> DataFrame:
    """The merge-suggestion report: one row per title, newest update first.

    Counts every stored member row with a product id over all headers of the
    title, so repeated appends inflate it (see :func:`suggestion_report_distinct`).
    """
    return report_of_counts(headers, member_counts(members))


def report_of_counts(headers: DataFrame, counts: DataFrame) -> DataFrame:
    """:func:`suggestion_report` from member counts per header, without the member rows."""
    return (
        _with_counts(headers, counts)
        .groupBy("title")
        .agg(
            F.sum("n_products").cast("long").alias("Products Count"),
            F.max("updated_at").alias("Updated At"),
        )
        .select(F.col("title").alias("Group Title"), "Products Count", "Updated At")
        .orderBy(F.desc("Updated At"), F.asc("Group Title"))
    )


def suggestion_report_distinct(
    headers: DataFrame, members: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Report with ``distinct_products`` next to the inflated ``products_count``."""
    per_title = (
        _paired_headers(headers, members)
        .groupBy("title")
        .agg(
            F.sum("n_products").cast("long").alias("products_count"),
            F.count(F.lit(1)).alias("headers"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    distinct = (
        title_products(headers, members, rows_per_task)
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("distinct_products"))
    )
    return per_title.join(distinct, "title", "left").select(
        "title",
        "products_count",
        F.coalesce(F.col("distinct_products"), F.lit(0)).alias("distinct_products"),
        "headers",
        "updated_at",
    )


def latest_header(headers: DataFrame) -> DataFrame:
    """``(title, id, created_at, updated_at, headers)``: each title's newest header.

    Newest is the greatest ``created_at``, ties broken by the greatest id. A
    ``max`` over a struct aggregates partially, so a title with many headers
    does not gather them in one task.
    """
    newest = F.max(F.struct("created_at", "id", "updated_at"))
    return (
        headers.groupBy("title")
        .agg(newest.alias("_h"), F.count(F.lit(1)).alias("headers"))
        .select("title", "_h.id", "_h.created_at", "_h.updated_at", "headers")
    )


def consolidate(
    headers: DataFrame, members: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Append-mode history compacted to one header per title and each product once.

    ``(product_duplicate_id, title, product_id, external_id, first_seen)``:
    the title's latest header id, the external id from the newest header that
    lists the product (ties within it: smallest non-NULL), and the earliest
    member write. Repeated member rows are folded per (header, product)
    before the join, and the pair-level fold is a partial aggregation.
    """
    per_header = (
        members.where(F.col("product_id").isNotNull())
        .groupBy(PDID, "product_id")
        .agg(F.min("external_id").alias("external_id"), F.min("created_at").alias("first_seen"))
    )
    paired = with_header_columns(per_header, headers, "product_id", rows_per_task)
    per_pair = paired.groupBy("title", "product_id").agg(
        F.max(F.struct("header_created_at", PDID, "external_id")).alias("_newest"),
        F.min("first_seen").alias("first_seen"),
    )
    latest = latest_header(headers).select("title", F.col("id").alias(PDID))
    pair_counts = per_pair.groupBy("title").agg(F.count(F.lit(1)).alias("_n"))
    hot = skew.hot_key_salts(pair_counts, "title", "_n", rows_per_task=rows_per_task)
    return skew.salted_join(per_pair, latest, "title", hot, "product_id", "inner").select(
        PDID, "title", "product_id", F.col("_newest.external_id").alias("external_id"), "first_seen"
    )


def consolidated_headers(headers: DataFrame, members: DataFrame) -> DataFrame:
    """Header rows of the compacted state: each title's latest header, updated_at from paired headers."""
    last_update = title_last_update(headers, members)
    return (
        latest_header(headers)
        .join(last_update.withColumnRenamed("updated_at", "_paired_update"), "title", "left")
        .select(
            "id", "title", "created_at",
            F.greatest(F.col("updated_at"), F.col("_paired_update")).alias("updated_at"),
        )
    )


def upsert_report(
    headers: DataFrame, members: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Report over consolidated state: counts are distinct products per title."""
    counts = (
        consolidate(headers, members, rows_per_task)
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("products_count"))
    )
    return (
        counts.join(title_last_update(headers, members), "title", "left")
        .select("title", "products_count", "updated_at")
        .orderBy(F.desc("updated_at"), F.asc("title"))
    )


def membership_at(
    headers: DataFrame, members: DataFrame, ts: str | dt.datetime,
    rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Distinct ``(title, product_id)`` under each title's newest header created at or before ``ts``."""
    visible = headers.where(F.col("created_at") <= ntz_literal(ts))
    current = latest_header(visible).select("id", "title", "created_at", "updated_at")
    rows = members.where(F.col("product_id").isNotNull()).select(PDID, "product_id").distinct()
    joined = with_header_columns(rows, current, "product_id", rows_per_task)
    return joined.select("title", "product_id").distinct()


def suggestion_changes_between_runs(
    headers: DataFrame, members: DataFrame, t1: str | dt.datetime, t2: str | dt.datetime
) -> DataFrame:
    """``(title, product_id, change)``: pairs that 'joined' or 'left' between ``t1`` and ``t2``."""
    before = membership_at(headers, members, t1).withColumn("_at1", F.lit(True))
    after = membership_at(headers, members, t2).withColumn("_at2", F.lit(True))
    both = before.join(after, ["title", "product_id"], "full_outer")
    return both.where(F.col("_at1").isNull() | F.col("_at2").isNull()).select(
        "title",
        "product_id",
        F.when(F.col("_at1").isNull(), F.lit("joined")).otherwise(F.lit("left")).alias("change"),
    )


def run_history(headers: DataFrame, members: DataFrame) -> DataFrame:
    """``(run_date, headers, rewritten_titles, member_rows)`` per day on which headers were written.

    ``rewritten_titles`` counts headers whose title already had an earlier
    header (created before it, ties broken by id), the rows an append-mode
    daily run writes again. Member rows are counted per header first.
    """
    first = headers.groupBy("title").agg(F.min(F.struct("created_at", "id")).alias("_first"))
    per_header = headers.join(first, "title").join(
        member_counts(members).select(F.col(PDID).alias("id"), "n_rows"), "id", "left"
    )
    rewritten = F.struct("created_at", "id") != F.col("_first")
    return per_header.groupBy(F.to_date("created_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("headers"),
        F.count_if(rewritten).alias("rewritten_titles"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("member_rows"),
    )
