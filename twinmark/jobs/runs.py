"""Jobs that plan and publish suggestion runs, then read back what they wrote.

Each job writes into a fresh state folder under the session's shared
checkpoint folder, or into ``state_dir``, where later runs find what earlier
ones wrote. The stored tables in ``tables_dir`` are attached as the
read-only base state, so new header ids continue after the stored ones and
daily runs see the stored members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark import session
from twinmark.functions.business_time import default_run_ts
from twinmark.jobs import DEFAULT_BACKFILL_FIRST, DEFAULT_BACKFILL_LAST, DEFAULT_RUN_DATE
from twinmark.operators import cleaning, merge, skew, state
from twinmark.plans import reconcile, suggest
from twinmark.sources import schemas, tables
from twinmark.sources.state_store import SuggestionStore, run_date_of

RUN_COLUMNS = [
    "product_duplicate_id", "title", "product_id", "external_id", "deleted_at", "created_at", "updated_at",
]


def _open_store(
    spark: SparkSession, tables_dir: str, purpose: str, with_base: bool = True, state_dir: str | None = None
) -> SuggestionStore:
    """The store in ``state_dir`` or a new folder, with the stored headers and members of ``tables_dir`` as base."""
    root = state_dir or session.new_work_dir(spark, purpose)
    if not with_base:
        return SuggestionStore(spark, root)
    return SuggestionStore(
        spark, root, tables.read_headers(spark, tables_dir), tables.read_members(spark, tables_dir)
    )


def bootstrap_suggestions(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, state_dir: str | None = None
) -> DataFrame:
    """One-off full run: headers and members for every key shared by two live products."""
    store = _open_store(spark, tables_dir, "bootstrap", state_dir=state_dir)
    run_id = suggest.run_bootstrap(store, tables.read_products(spark, tables_dir), run_date)
    return store.run_members(run_id).select(*RUN_COLUMNS)


def bootstrap_suggestions_collated(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Bootstrap whose keys match ignoring case and accents at every stage."""
    planned = suggest.plan_bootstrap(
        tables.read_products(spark, tables_dir),
        tables.read_headers(spark, tables_dir),
        run_date,
        key_match="ci_ai",
    )
    store = _open_store(spark, tables_dir, "bootstrap-ci-ai")
    run_id = 1
    store.write_run(run_id, planned.headers, planned.members, run_date, default_run_ts(run_date), "bootstrap")
    return store.run_members(run_id).select("title", "product_id", "external_id")


def daily_suggestions(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, state_dir: str | None = None
) -> DataFrame:
    """Daily append run: full groups for keys found by either daily branch."""
    store = _open_store(spark, tables_dir, "daily", state_dir=state_dir)
    run_id = suggest.run_daily(store, tables.read_products(spark, tables_dir), run_date, mode="append")
    return store.run_members(run_id).select(*RUN_COLUMNS)


def daily_suggestions_upsert(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, state_dir: str | None = None
) -> DataFrame:
    """Daily upsert run: only pairs not stored yet, under each title's latest header."""
    store = _open_store(spark, tables_dir, "daily-upsert", state_dir=state_dir)
    run_id = suggest.run_daily(store, tables.read_products(spark, tables_dir), run_date, mode="upsert")
    return store.run_members(run_id).select(*RUN_COLUMNS)


def backfill_daily_runs(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = DEFAULT_BACKFILL_FIRST,
    last: dt.date = DEFAULT_BACKFILL_LAST,
    state_dir: str | None = None,
) -> DataFrame:
    """Daily append runs for each date of a range in order; every member row written.

    With ``state_dir`` a backfill that broke off goes on at its first unpublished date.
    """
    store = _open_store(spark, tables_dir, "backfill", state_dir=state_dir)
    run_ids = suggest.run_backfill(store, tables.read_products(spark, tables_dir), first, last)
    rows = store.run_members(run_ids[0])
    for r in run_ids[1:]:
        rows = rows.unionByName(store.run_members(r))
    return rows.select(run_date_of("run_id").alias("run_date"), "title", "product_id", "external_id")


def run_metrics(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, mode: str = "daily"
) -> DataFrame:
    """Groups, member rows and largest group a run would write, and live NULL-key products."""
    products = tables.read_products(spark, tables_dir)
    headers = tables.read_headers(spark, tables_dir)
    if mode == "bootstrap":
        planned = suggest.plan_bootstrap(products, headers, run_date)
    elif mode == "daily":
        planned = suggest.plan_daily(products, headers, tables.read_members(spark, tables_dir), run_date)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'bootstrap' or 'daily'")
    return suggest.run_metrics(planned, products)


def state_write_read_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored headers and members as run 1 of a run-folder store and read them back."""
    headers = tables.read_headers(spark, tables_dir)
    members = tables.read_members(spark, tables_dir)
    counts = members.groupBy("product_duplicate_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = skew.hot_key_salts(counts, "product_duplicate_id", "_n")
    row_key = F.xxhash64(*[F.col(c) for c in schemas.MEMBER_COLUMNS])
    titled = skew.salted_join(
        members.withColumn("_row", row_key),
        headers.select(F.col("id").alias("product_duplicate_id"), "title"),
        "product_duplicate_id",
        hot,
        "_row",
        "left",
    ).drop("_row")
    store = _open_store(spark, tables_dir, "round-trip", with_base=False)
    store.write_run(1, headers, titled, mode="copy")
    return store.run_members(1).select("run_id", *RUN_COLUMNS)


def consolidate_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored append history into upsert form, published as a new state version."""
    headers = tables.read_headers(spark, tables_dir)
    members = tables.read_members(spark, tables_dir)
    pairs = state.consolidate(headers, members)
    compact_members = pairs.select(
        "product_duplicate_id",
        "external_id",
        "product_id",
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        F.col("first_seen").alias("created_at"),
        F.col("first_seen").alias("updated_at"),
        "title",
    )
    store = _open_store(spark, tables_dir, "consolidated", with_base=False)
    store.write_run(1, state.consolidated_headers(headers, members), compact_members, mode="consolidated")
    return store.run_members(1).select(
        "product_duplicate_id", "title", "product_id", "external_id", F.col("created_at").alias("first_seen")
    )


def reconcile_suggestions(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, state_dir: str | None = None
) -> DataFrame:
    """Stored suggestions to keep, add and drop for today's catalog, also written as a new state.

    The new state goes to ``state_dir``, a folder without runs, and is complete
    once its run is published; the stored tables stay as they are.
    """
    store = _open_store(spark, tables_dir, "reconciled", with_base=False, state_dir=state_dir)
    if store.published_run_ids():
        raise ValueError(f"{store.root} already holds suggestions; give a new folder")
    session.checkpoint_root(spark)
    headers = tables.read_headers(spark, tables_dir)
    pairs = reconcile.compare(tables.read_products(spark, tables_dir), headers, tables.read_members(spark, tables_dir)).checkpoint()
    run_ts = default_run_ts(run_date)
    planned = reconcile.plan_reconciled(pairs, headers, run_ts)
    store.write_run(1, planned.headers, planned.members, run_date, run_ts, "reconciled")
    return pairs.select("title", "product_id", "action")


def merge_suggested_products(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, state_dir: str | None = None
) -> DataFrame:
    """The catalog after merging the suggested groups, written as a new products table and read back.

    The table goes to ``state_dir`` or a new folder; an existing one is never overwritten.
    """
    merged = merge.merge_suggested(
        tables.read_products(spark, tables_dir),
        tables.read_headers(spark, tables_dir),
        tables.read_members(spark, tables_dir),
        default_run_ts(run_date),
    )
    path = tables.table_path(state_dir or session.new_work_dir(spark, "merged"), tables.PRODUCTS)
    merged.write.parquet(path)
    return spark.read.parquet(path)


def clean_catalog(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The catalog with one spelling per category, gender and code marker, written as a new products table.

    The table goes to ``state_dir`` or a new folder, which any job on the catalog
    alone takes as its tables folder; an existing table is never overwritten.
    """
    products = tables.read_products(spark, tables_dir)
    spellings = session.new_work_dir(spark, "spellings")
    for column in ("category", "gender"):
        cleaning.spellings(products, column).write.parquet(f"{spellings}/{column}")
    categories, genders = (spark.read.parquet(f"{spellings}/{column}") for column in ("category", "gender"))
    path = tables.table_path(state_dir or session.new_work_dir(spark, "clean-catalog"), tables.PRODUCTS)
    cleaning.clean_catalog(products, categories, genders).write.parquet(path)
    return tables.read_declared(spark, path, schemas.PRODUCTS)
