"""Edge cases of selection, marking, reporting and ids, plus a generated-catalog property."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinmark.operators import detect, state
from twinmark.sources import schemas, tables

T = dt.datetime
D = dt.date(2024, 1, 3)


def catalog(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def no_headers(spark):
    return spark.createDataFrame([], schemas.HEADERS)


def test_null_created_at_never_counts_but_joins_a_selected_group(spark):
    rows = [
        (1, None, "ProductID: a", "c", "Men", T(2024, 1, 1), None),
        (2, None, "ProductID: a", "c", "Men", T(2024, 1, 2), None),
        (3, None, "ProductID: a", "c", "Men", None, None),
        (4, None, "ProductID: b", "c", "Men", T(2024, 1, 1), None),
        (5, None, "ProductID: b", "c", "Men", None, None),
    ]
    members = detect.duplicate_members(catalog(spark, rows), D)
    assert {(r.group_title, r.product_id) for r in members.collect()} == {
        ("A-C-Men", 1), ("A-C-Men", 2), ("A-C-Men", 3)
    }


def test_report_drops_headers_without_members_and_latest_header_breaks_ties_by_id(spark):
    headers = spark.createDataFrame(
        [(1, "T", T(2024, 1, 1), T(2024, 1, 1)), (2, "T", T(2024, 1, 1), T(2024, 1, 2)),
         (3, "U", T(2024, 1, 1), T(2024, 1, 3))],
        schemas.HEADERS,
    )
    members = spark.createDataFrame(
        [(1, None, 10, None, T(2024, 1, 1), T(2024, 1, 1))] * 2, schemas.MEMBERS
    )
    report = state.suggestion_report(headers, members).collect()
    assert [(r["Group Title"], r["Products Count"], r["Updated At"]) for r in report] == [("T", 2, T(2024, 1, 1))]
    latest = {r.title: r.id for r in state.latest_header(headers).collect()}
    assert latest == {"T": 2, "U": 3}


PRODUCT_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["ProductID: a", "ProductID: A", "x,ProductID: b", "promo", None]),
        st.sampled_from(["shoes", "Shoes", None]),
        st.sampled_from(["Men", "men", None]),
        st.sampled_from([T(2024, 1, 1), T(2024, 1, 2, 23, 59), T(2024, 1, 3), None]),
        st.booleans(),
    ),
    max_size=25,
)


def brute_members(rows):
    def key(tags, category, gender):
        if tags is None or category is None or gender is None:
            return None
        code = tags.split("ProductID: ")[-1].split(",")[0]
        return f"{code.upper()}-{category.upper()}-{gender}"

    live = [(i, key(t, c, g), ts) for i, (t, c, g, ts, deleted) in enumerate(rows) if not deleted]
    counts = {}
    for _, k, ts in live:
        if k is not None and ts is not None and ts < T(2024, 1, 3):
            counts[k] = counts.get(k, 0) + 1
    return {(k, i) for i, k, _ in live if counts.get(k, 0) >= 2}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=PRODUCT_ROWS, partitions=st.integers(min_value=1, max_value=6))
def test_members_match_brute_force_whatever_the_partitioning(spark, rows, partitions):
    products = catalog(spark, [
        (i, None, t, c, g, ts, T(2024, 1, 1) if deleted else None) for i, (t, c, g, ts, deleted) in enumerate(rows)
    ]).repartition(partitions)
    got = {(r.group_title, r.product_id) for r in detect.duplicate_members(products, D, rows_per_task=2).collect()}
    assert got == brute_members(rows)
    assert detect.duplicate_members(products, D).where(F.col("group_title").isNull()).count() == 0


def test_reader_rejects_a_catalog_without_a_declared_column(spark):
    folder = tempfile.mkdtemp(prefix="bad-catalog-")
    catalog(spark, [(1, None, "ProductID: a", "c", "Men", T(2024, 1, 1), None)]).drop("gender").write.parquet(
        f"{folder}/products.parquet"
    )
    with pytest.raises(tables.SchemaMismatch, match="gender"):
        tables.read_products(spark, folder)
