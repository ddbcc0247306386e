"""Feed application against a record-by-record replay, and streams against batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from twinmark.jobs import feed_jobs
from twinmark.operators import feed
from twinmark.sources import schemas, tables

VALID_OPS = {"insert", "update", "delete"}
REPLACED = ["external_id", "tags", "category", "gender", "created_at"]


def replay(products: pd.DataFrame, records: pd.DataFrame) -> dict:
    """Apply valid records one at a time in seq order, as a database would."""
    catalog = {r["id"]: dict(r) for r in products.to_dict("records")}
    seen = set()
    for r in records.sort_values("seq").to_dict("records"):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        op, pid = r["op"], r["id"]
        if pd.isna(pid) or op not in VALID_OPS:
            continue
        if op in ("insert", "update"):
            if pd.isna(r["created_at"]):
                continue
            row = catalog.get(pid, {"id": pid, "deleted_at": None})
            for c in REPLACED:
                row[c] = r[c]
            catalog[pid] = row
        elif pid in catalog:
            catalog[pid]["deleted_at"] = r["deleted_at"]
    return catalog


def _norm(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def as_rows(catalog: dict) -> set:
    return {tuple(_norm(row[c]) for c in schemas.PRODUCT_COLUMNS) for row in catalog.values()}


def spark_rows(df) -> set:
    return {tuple(_norm(x) for x in r) for r in df.select(*schemas.PRODUCT_COLUMNS).collect()}


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return tables.read_products(spark, odd_dir), tables.read_feed(spark, odd_dir)


@pytest.fixture(scope="module")
def replayed(odd_tables):
    products, records = odd_tables
    return as_rows(replay(products.toPandas(), records.toPandas()))


def test_ingest_equals_record_by_record_replay(odd_tables, replayed):
    products, records = odd_tables
    assert spark_rows(feed.ingest(products, records)) == replayed


def split_feed(spark, odd_dir: str, parts: int) -> str:
    """Write the feed as ``parts`` files in seq order, for a stream with several batches."""
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    order = Window.orderBy("seq", "arrived_at")
    rows = tables.read_feed(spark, odd_dir).withColumn("_part", F.ntile(parts).over(order))
    for p in range(1, parts + 1):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p:03d}")
        )
    return folder


RECORDS = st.lists(
    st.tuples(
        st.sampled_from(["insert", "update", "delete", "INSERT", "", None]),
        st.sampled_from([1, 2, 3, 4, None]),
        st.sampled_from(["ProductID: a", "ProductID: b", None]),
        st.sampled_from([dt.datetime(2025, 1, 1, 8), None]),
        st.sampled_from([dt.datetime(2025, 1, 2, 9), dt.datetime(2025, 1, 3, 9)]),
    ),
    max_size=14,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=RECORDS, order=st.randoms(use_true_random=False))
def test_ingest_matches_replay_for_generated_sequences(spark, records, order):
    base = spark.createDataFrame(
        [(1, "E1", "ProductID: a", "c", "Men", dt.datetime(2024, 1, 1), None),
         (2, "E2", "ProductID: b", "c", "Men", dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1))],
        schemas.PRODUCTS,
    )
    rows = []
    for seq, (op, pid, tags, created, deleted) in enumerate(records, start=1):
        upsert = op in ("insert", "update")
        rows.append((seq, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq), op, pid, f"X{seq}",
                     tags, "c", "Men", created if upsert or op is None else None,
                     deleted if op == "delete" else None))
    order.shuffle(rows)
    rows += rows[: len(rows) // 3]  # redelivered copies
    feed_rows = spark.createDataFrame(rows, schemas.FEED)
    want = as_rows(replay(base.toPandas(), feed_rows.toPandas()))
    assert spark_rows(feed.ingest(base, feed_rows)) == want


def test_streamed_suggestions_keep_only_the_columns_of_a_pair(spark, small_dir, tmp_path):
    feed_jobs.stream_suggestions(spark, small_dir, state_dir=str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/base/keyed")
    assert set(kept.columns) - {"batch_id", "attempt", "bucket"} == {"group_title", "id", "external_id"}
