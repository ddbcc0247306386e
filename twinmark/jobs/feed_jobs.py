"""Jobs over the arriving product feed, as batch reads and as streams.

Jobs that keep tables do so in a fresh folder, or in ``state_dir``, where a
restarted stream goes on behind the records it has already applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark import session
from twinmark.functions.business_time import business_now
from twinmark.operators import export_changes, feed, history
from twinmark.sources import schemas, tables
from twinmark.streaming import feed_stream
from twinmark.streaming.batch_log import BatchLog


def business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business date and daily window of each feed arrival."""
    return feed.business_dates(tables.read_feed(spark, tables_dir))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts that arrived on a later business day than their listing day."""
    return feed.late_rows(tables.read_feed(spark, tables_dir))


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records delivered more than once."""
    return feed.redeliveries(tables.read_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid feed records with the first reason they fail validation."""
    return feed.quarantine(tables.read_feed(spark, tables_dir))


def feed_ops_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records per arrival day and operation, with redeliveries and missing ids."""
    return feed.ops_summary(tables.read_feed(spark, tables_dir))


def feed_key_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose match key the feed changes."""
    return feed.key_changes(tables.read_products(spark, tables_dir), tables.read_feed(spark, tables_dir))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each product as the feed changed it, to look up past states and repeat past runs."""
    session.checkpoint_root(spark)
    return history.catalog_history(tables.read_products(spark, tables_dir), tables.read_feed(spark, tables_dir))


def feed_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the whole feed to the catalog as one batch of the catalog upkeep, and read the catalog back."""
    root = state_dir or session.new_work_dir(spark, "feed-ingest")
    upkeep = feed_stream.CatalogUpkeep(spark, tables.read_products(spark, tables_dir), root)
    upkeep(tables.read_feed(spark, tables_dir), 0)
    return upkeep.catalog()


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.read_feed_stream(spark, tables.table_path(tables_dir, tables.FEED))


def stream_feed_to_catalog(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Catalog kept current from the feed read as a stream; the final catalog."""
    root = state_dir or session.new_work_dir(spark, "stream-catalog")
    upkeep = feed_stream.CatalogUpkeep(spark, tables.read_products(spark, tables_dir), f"{root}/tables")
    feed_stream.run_until_caught_up(_stream(spark, tables_dir), upkeep, f"{root}/checkpoint")
    return upkeep.catalog()


def stream_feed_quarantine(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Invalid feed records set aside as they stream in; the final side table."""
    root = state_dir or session.new_work_dir(spark, "stream-quarantine")
    sink = feed_stream.QuarantineUpkeep(spark, f"{root}/tables")
    feed_stream.run_until_caught_up(_stream(spark, tables_dir), sink, f"{root}/checkpoint")
    return sink.result()


def stream_new_product_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running count of valid new products per arrival business day; the final counts."""
    root = state_dir or session.new_work_dir(spark, "stream-new-counts")
    sink = feed_stream.NewProductCounts(spark, f"{root}/tables")
    feed_stream.run_until_caught_up(_stream(spark, tables_dir), sink, f"{root}/checkpoint")
    return sink.counts()


def stream_duplicate_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Alerts raised when an arriving product gives its key a second live product."""
    root = state_dir or session.new_work_dir(spark, "stream-alerts")
    sink = feed_stream.DuplicateAlerts(spark, tables.read_products(spark, tables_dir), f"{root}/tables")
    feed_stream.run_until_caught_up(_stream(spark, tables_dir), sink, f"{root}/checkpoint")
    return sink.alerts()


def stream_suggestions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge suggestions kept current in upsert mode from the feed stream; final pairs."""
    root = state_dir or session.new_work_dir(spark, "stream-suggestions")
    sink = feed_stream.SuggestionUpkeep(spark, tables.read_products(spark, tables_dir), root)
    feed_stream.run_until_caught_up(_stream(spark, tables_dir), sink, f"{root}/checkpoint")
    return sink.suggestions().select("title", "product_id", "external_id").where(F.col("title").isNotNull())


def stream_batch_log(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows read and written, duration and lag of every batch that kept the catalog current from the feed."""
    root = state_dir or session.new_work_dir(spark, "stream-log")
    upkeep = feed_stream.CatalogUpkeep(spark, tables.read_products(spark, tables_dir), f"{root}/tables")
    log = BatchLog(spark, f"{root}/batches", upkeep.tables)
    feed_stream.run_until_caught_up(_stream(spark, tables_dir), upkeep, f"{root}/checkpoint", log)
    return log.batches()


def catalog_export_changes(
    spark: SparkSession, tables_dir: str, new_export: str, run_ts: dt.datetime | None = None, state_dir: str | None = None
) -> DataFrame:
    """What changed from the catalog in ``tables_dir`` to the export at ``new_export``, written as a product feed.

    ``run_ts`` is the business time of the new export, by default now. The feed goes to
    ``state_dir`` as a table of its own.
    """
    run_ts = run_ts or business_now()
    new = tables.read_declared(spark, new_export, schemas.PRODUCTS)
    changed = export_changes.changes(tables.read_products(spark, tables_dir), new, run_ts)
    path = tables.table_path(state_dir or session.new_work_dir(spark, "export-changes"), tables.FEED)
    export_changes.as_feed(changed, run_ts).write.parquet(path)
    written = tables.read_declared(spark, path, schemas.FEED)
    return written.select("id", "op", *feed.REPLACED, "deleted_at")
