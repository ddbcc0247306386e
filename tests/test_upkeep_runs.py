"""Nightly operation on kept state, reconciled suggestions, merged products and near codes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from twinmark.functions.business_time import business_date
from twinmark.jobs import runs
from twinmark.operators import feed, merge, near_codes
from twinmark.plans import reconcile
from twinmark.sources import schemas, tables
from twinmark.sources.state_store import SuggestionStore

FIRST = dt.date(2025, 1, 1)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def shop(spark):
    """Products, headers and members with every case of keeping, adding, dropping and merging."""
    t = dt.datetime(2024, 1, 1)
    tag = "ProductID: {}".format
    products = [
        (1, "X1", tag("a"), "hat", "Men", t, None),
        (2, "X2", tag("A"), "hat", "Men", t, None),
        (3, "X3", tag("a"), "hat", "Men", t, None),
        (4, "X4", tag("a"), "hat", "Men", t, t),
        (5, "X5", tag("b"), "hat", "Men", t, None),
        (6, "X6", tag("c"), "hat", None, t, None),
        (7, "X7", tag(" "), "hat", "Men", t, None),
        (8, "X8", tag(" "), "hat", "Men", t, None),
        (9, "X9", "new", "hat", "Men", None, None),
        (10, None, "new,red", "hat", "Men", t, None),
    ]
    headers = [(1, "A-HAT-Men", t, t), (2, "A-HAT-Men", t, t), (3, " -HAT-Men", t, t), (4, "NEW-HAT-Men", t, t), (5, "a-hat-Men", t, t)]
    listed = [(1, 1), (2, 1), (2, 2), (2, 4), (2, 5), (2, None), (3, 7), (3, 8), (4, 9), (4, 10), (5, 3), (99, 3)]
    members = [(h, None, p, None, t, t) for h, p in listed] + [(1, None, 3, t, t, t)]
    return (
        spark.createDataFrame(products, schemas.PRODUCTS),
        spark.createDataFrame(headers, schemas.HEADERS),
        spark.createDataFrame(members, "product_duplicate_id long, external_id string, product_id long, deleted_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"),
    )


def test_reconciled_state_has_nothing_left_to_change(spark, shop, tmp_path):
    products, headers, members = shop
    pairs = reconcile.compare(products, headers, members).checkpoint()
    found = {(r.title, r.product_id): r.action for r in pairs.collect()}
    assert found == {
        ("A-HAT-Men", 1): "keep", ("A-HAT-Men", 2): "keep", ("A-HAT-Men", 3): "add", ("A-HAT-Men", 4): "drop",
        ("A-HAT-Men", 5): "drop", ("a-hat-Men", 3): "drop", (" -HAT-Men", 7): "keep", (" -HAT-Men", 8): "keep",
        ("NEW-HAT-Men", 9): "keep", ("NEW-HAT-Men", 10): "keep",
    }
    store = SuggestionStore(spark, str(tmp_path))
    now = dt.datetime(2024, 5, 1)
    planned = reconcile.plan_reconciled(pairs, headers, now)
    store.write_run(1, planned.headers, planned.members)
    again = reconcile.compare(products, store.headers(), store.members())
    assert {(r.title, r.product_id): r.action for r in again.collect()} == {k: "keep" for k, v in found.items() if v != "drop"}
    stamps = {r.title: (r.id, r.updated_at) for r in store.headers().collect()}
    assert stamps["A-HAT-Men"] == (2, now) and stamps["NEW-HAT-Men"] == (4, dt.datetime(2024, 1, 1))


def test_merging_keeps_the_smallest_id_and_settles(shop):
    products, headers, members = shop
    now = dt.datetime(2024, 5, 1)
    merged = merge.merge_suggested(products, headers, members, now).checkpoint()
    changed = [(r.id, r.merged_into, r.deleted_at) for r in merged.where("merged_into is not null").collect()]
    assert merged.count() == 10 and changed == [(2, 1, now)]
    again = merge.merge_suggested(merged.drop("merged_into"), headers, members, now)
    assert again.where("merged_into is not null").count() == 0


def test_existing_state_is_not_replaced(spark, small_dir, tmp_path):
    runs.reconcile_suggestions(spark, small_dir, state_dir=str(tmp_path))
    with pytest.raises(ValueError, match="already holds"):
        runs.reconcile_suggestions(spark, small_dir, state_dir=str(tmp_path))


def _distance(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_near_codes_against_every_pair(spark):
    codes = ["A", "B", " A", "AB", "BA", "AAB", "ABA", "ABAB", "ABAB ", "BABA", "ÄB", "A B", "", "  ", "😀AB", "aab", "AAAA", "AAA", "a" * 300, "a" * 299]
    table = [(i, None, f"x,ProductID: {c},y", "hat", "Men" if i % 7 else "men", None, None) for i, c in enumerate(codes * 2)]
    table += [(90, None, "A", "hat", "Men", None, None), (91, None, "ProductID: AC", None, "Men", None, None)]
    found = near_codes.near_code_twins(spark.createDataFrame(table, schemas.PRODUCTS))
    counts = Counter((r[4], r[2][13:-2].upper()) for r in table[:-2] if r[2][13:-2].strip(" "))
    expected = {
        ("HAT", g, *sorted((a, b), key=str.encode), _distance(a.strip(" "), b.strip(" ")))
        for g, a in counts for h, b in counts if g == h and a != b and _distance(a.strip(" "), b.strip(" ")) <= 1
    }
    got = found.collect()
    assert len(got) == len(expected) and {tuple(r)[:5] for r in got} == expected
    assert all((r.products_a, r.products_b) == (counts[r.gender, r.code_a], counts[r.gender, r.code_b]) for r in got)


def test_near_codes_shuffle_their_forms_once(spark):
    table = [(i, None, f"ProductID: C{i:03d}", "hat", "Men", None, None) for i in range(200)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_codes.near_code_twins(spark.createDataFrame(table, schemas.PRODUCTS))
        assert len(found.collect()) == 200 * (9 + 9 + 1) // 2
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReusedExchange" in plan
