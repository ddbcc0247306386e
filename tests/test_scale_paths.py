"""Skew handling, id assignment, run publishing, plans and approximate summaries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from differential import assert_same_bag
from twinmark.jobs import detection, profiles, reference_sql
from twinmark.operators import detect, ids, profile, quality, skew, state
from twinmark.sources import schemas, tables
from twinmark.sources.state_store import SuggestionStore


def hot_rows(spark, hot_rows_count=500, cold_keys=50):
    """One key holding most rows, plus a tail of small keys and a NULL key."""
    rows = [(i, "HOT") for i in range(hot_rows_count)]
    rows += [(hot_rows_count + k * 3 + j, f"K{k}") for k in range(cold_keys) for j in range(3)]
    rows += [(10_000 + i, None) for i in range(5)]
    return spark.createDataFrame(rows, "id long, group_title string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    big = hot_rows(spark)
    per_key = spark.createDataFrame(
        [("HOT", 1)] + [(f"K{k}", k) for k in range(0, 50, 2)], "group_title string, v int"
    )
    counts = big.groupBy("group_title").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.hot_key_salts(counts, "group_title", "n", rows_per_task=40)
    assert {r.group_title: r._salts for r in hot.collect()} == {"HOT": 13}
    salted = skew.salted_join(big, per_key, "group_title", hot, "id", how)
    plain = big.join(per_key, "group_title", how)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.select(*salted.columns).collect()))


def test_larger_states_are_validated_by_more_tasks(spark, small_dir):
    stored = [read(spark, small_dir) for read in (tables.read_products, tables.read_headers, tables.read_members)]
    n_products, n_headers, n_members = (t.count() for t in stored)
    found = quality.state_validation(*stored, rows_per_task=20)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    for rows in (n_products + n_members, n_headers + n_members, n_headers):
        assert f", {-(-rows // 20)}" in plan
    assert_same_bag(found, small_dir, reference_sql("state_validation"))


def test_hot_key_table_is_bounded(spark):
    counts = spark.range(1000).select(F.col("id").cast("string").alias("k"), (F.col("id") + 100).alias("n"))
    hot = skew.hot_key_salts(counts, "k", "n", rows_per_task=10, max_hot_keys=7)
    assert hot.count() == 7
    assert {r.k for r in hot.collect()} == {str(i) for i in range(993, 1000)}


def test_member_expansion_with_salting_matches_sql(spark, small_dir):
    products = tables.read_products(spark, small_dir)
    salted = detect.duplicate_members(products, dt.date(2025, 1, 1), rows_per_task=5)
    assert_same_bag(salted, small_dir, reference_sql("duplicate_members"))


def test_ids_are_consecutive_over_many_partitions(spark):
    titles = spark.range(5000).select(F.format_string("T%05d", F.col("id")).alias("title")).repartition(13)
    base = spark.createDataFrame([(41,)], "id long")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        numbered = ids.assign_consecutive_ids(titles, "title", ids.next_id_base(base))
        assert numbered.select(F.spark_partition_id()).distinct().count() > 1
        got = numbered.collect()
    finally:
        spark.conf.unset(merging)
    assert sorted(r.id for r in got) == list(range(42, 5042))
    assert [r.title for r in sorted(got, key=lambda r: r.id)] == [f"T{i:05d}" for i in range(5000)]


def test_ids_start_after_zero_without_headers(spark):
    titles = spark.createDataFrame([("b",), ("a",)], "title string")
    empty = spark.createDataFrame([], schemas.HEADERS)
    got = {r.title: r.id for r in ids.assign_consecutive_ids(titles, "title", ids.next_id_base(empty)).collect()}
    assert got == {"a": 1, "b": 2}


def test_last_header_id_is_found_without_reading_titles(spark, small_dir):
    store = SuggestionStore(spark, tempfile.mkdtemp(prefix="store-"), tables.read_headers(spark, small_dir))
    last = store.headers().agg(F.max("id"))
    assert "ReadSchema: struct<id:bigint>" in last._jdf.queryExecution().executedPlan().toString()
    assert last.first()[0] == tables.read_headers(spark, small_dir).agg(F.max("id")).first()[0]


def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir):
    for job in [detection.duplicate_members, detection.daily_keys, profiles.new_product_twins]:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in plan, (job.__name__, bad)


def test_live_filter_reaches_the_parquet_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = detection.live_products(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        narrow = detection.tag_code(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        window = detection.new_products(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNull(deleted_at)]" in plan
    assert "ReadSchema: struct<id:bigint,tags:string>" in narrow
    assert "GreaterThanOrEqual(created_at" in window and "LessThan(created_at" in window


def test_report_pre_aggregates_members_before_joining(spark, small_dir):
    h, m = tables.read_headers(spark, small_dir), tables.read_members(spark, small_dir)
    plan = state.title_member_count(h, m)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [product_duplicate_id") > plan.index("Join")


def exact_sizes(tables_dir: str) -> list[int]:
    con = duckdb.connect()
    key = ("upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || "
           "upper(replace(category, 'ß', 'SS')) || '-' || gender")
    return sorted(r[0] for r in con.execute(
        f"SELECT count(*) FROM read_parquet('{tables_dir}/products.parquet') "
        f"WHERE deleted_at IS NULL AND ({key}) IS NOT NULL GROUP BY {key}"
    ).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_summaries_are_within_bounds(spark, folder):
    from conftest import tables_root

    tables_dir = os.path.join(tables_root(), folder)
    products = tables.read_products(spark, tables_dir)
    sizes = exact_sizes(tables_dir)
    total = sum(sizes)
    dup = sorted(s for s in sizes if s >= 2)
    for r in profile.approx_group_size_quantiles(products).collect():
        assert r.size in dup
        ranks = [i + 1 for i, s in enumerate(dup) if s == r.size]
        target = r.q * len(dup)
        assert min(abs(k - target) for k in ranks) <= 0.01 * len(dup) + 1
        if r.q == 1.0:
            assert r.size == dup[-1]
    hot = {r.group_title: r.n_estimate for r in profile.approx_hot_keys(products).collect()}
    exact = {r.group_title: r.n for r in detect.live_keyed(products).groupBy("group_title")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in hot and abs(hot[k] - n) <= 0.005 * total
        if n < 0.005 * total:
            assert k not in hot
    months = profile.approx_distinct_keys(products).collect()
    exact_months = {
        r.month: r.n for r in detect.live_keyed(products).where(F.col("created_at").isNotNull())
        .groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(F.count_distinct("group_title").alias("n")).collect()
    }
    assert {r.month for r in months} == set(exact_months)
    for r in months:
        assert abs(r.distinct_keys - exact_months[r.month]) <= 0.05 * exact_months[r.month]
