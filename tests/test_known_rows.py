"""Reports and checks over a small catalog, with every expected row written out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from twinmark.jobs import detection, feed_jobs, profiles, suggestions
from twinmark.sources import schemas

T = dt.datetime
UTC = dt.timezone.utc
RUN_1, RUN_2 = T(2024, 1, 2, 0, 5), T(2024, 1, 3, 0, 5)

# id, external_id, tags, category, gender, created_at, deleted_at
PRODUCTS = [
    (1, "E1", "ProductID: a1", "shoes", "Men", T(2024, 1, 1, 9), None),
    (2, "E1", "ProductID: a1", "Shoes", "Men", T(2024, 1, 1, 9), None),
    (3, "E2", "ProductID: a1", "shoes", "Men", T(2024, 1, 2, 9), None),
    (4, "E3", "ProductID: b2", "bags", "Women", T(2024, 1, 2, 9), T(2024, 1, 3, 9)),
    (5, "E2", "ProductID: b2", "bags", "Women", T(2024, 1, 2, 9), None),
    (6, None, "red,blue", "bags", "Women", T(2024, 1, 3, 9), None),
    (7, "E4", "red,productid: q", "bags", "women", T(2024, 1, 3, 9), None),
    (8, "E2", None, "bags", "Women", T(2024, 1, 3, 9), None),
    (9, None, "ProductID: e5-t", "shirt", "Men", T(2024, 1, 4, 9), None),
    (10, None, "ProductID: e5", "t-shirt", "Men", T(2024, 1, 4, 9), None),
]
# id, title, time of the run
HEADERS = [
    (10, "A1-SHOES-Men", RUN_1),
    (11, "A1-SHOES-Men", RUN_2),
    (12, "OLD-BAGS-Women", RUN_2),
    (13, "EMPTY-HATS-Men", RUN_2),
]
# header, product, time of the run; header 77 and product 99 do not exist
MEMBERS = [
    (10, 1, RUN_1), (10, 2, RUN_1),
    (11, 1, RUN_2), (11, 2, RUN_2), (11, 2, RUN_2),
    (12, 5, RUN_2), (12, 2, RUN_2), (12, 99, RUN_2), (12, None, RUN_2),
    (77, 3, RUN_2),
]
LATE = (1, T(2024, 1, 5, 1, tzinfo=UTC), "insert", 20, "F1", "ProductID: a1", "shoes", "Men", T(2024, 1, 3, 9), None)
FEED = [
    LATE,
    (1, T(2024, 1, 5, 4, tzinfo=UTC), *LATE[2:]),
    # 18:00 UTC is past midnight in the business zone.
    (2, T(2024, 1, 5, 18, tzinfo=UTC), "insert", 21, "F2", "ProductID: z", "shoes", "Men", T(2024, 1, 6, 0, 30), None),
    (3, T(2024, 1, 5, 2, tzinfo=UTC), "update", 5, "E2", "ProductID: c3", "bags", "Women", T(2024, 1, 2, 9), None),
    (4, T(2024, 1, 5, 2, tzinfo=UTC), "INSERT", None, "F3", "ProductID: z", "shoes", "Men", T(2024, 1, 5, 9), None),
    (5, T(2024, 1, 5, 3, tzinfo=UTC), "delete", 1, None, None, None, None, None, T(2024, 1, 5, 10)),
]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    root = tempfile.mkdtemp(prefix="known-rows-")
    written = {
        "products": spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        "product_duplicates": spark.createDataFrame([(i, t, at, at) for i, t, at in HEADERS], schemas.HEADERS),
        "product_duplicate_lists": spark.createDataFrame([(h, None, p, None, at, at) for h, p, at in MEMBERS], schemas.MEMBERS),
        "product_feed": spark.createDataFrame(FEED, schemas.FEED),
    }
    for name, rows in written.items():
        rows.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


DAY = dt.date
EXPECTED = {
    suggestions.state_validation: [
        ("orphan_member", 77, 3), ("null_product", 12, None), ("unknown_product", 12, 99),
        ("repeated_member", 11, 2), ("repeated_title", 11, None),
    ],
    suggestions.headers_without_members: [(13, "EMPTY-HATS-Men", RUN_2)],
    suggestions.suggestion_coverage: [(5, 2, 3, 0.4)],
    suggestions.unsuggested_duplicates: [
        ("A1-SHOES-Men", 3, T(2024, 1, 2, 9)), ("E5-T-SHIRT-Men", 9, T(2024, 1, 4, 9)), ("E5-T-SHIRT-Men", 10, T(2024, 1, 4, 9)),
    ],
    suggestions.open_suggestions: [("A1-SHOES-Men", 3, 2, 2)],
    suggestions.moved_products: [("OLD-BAGS-Women", 5, "B2-BAGS-Women"), ("OLD-BAGS-Women", 2, "A1-SHOES-Men")],
    suggestions.cross_title_products: [(2, 2, 3)],
    suggestions.member_inflation: [("A1-SHOES-Men", 5, 2, 2.5)],
    suggestions.upsert_report: [("A1-SHOES-Men", 2, RUN_2), ("OLD-BAGS-Women", 3, RUN_2)],
    suggestions.run_history: [(DAY(2024, 1, 2), 1, 0, 2), (DAY(2024, 1, 3), 3, 1, 7)],
    suggestions.separator_collisions: [("E5-T-SHIRT-Men", 2, 2)],
    suggestions.gender_case_variants: [("RED-BAGS", "women", 2, 2)],
    suggestions.marker_missing_products: [(6, "red", False, "RED-BAGS-Women"), (7, "red", True, "RED-BAGS-women")],
    profiles.category_duplicate_summary: [("SHOES", 3, 1, 3), ("BAGS", 3, 0, 0), ("SHIRT", 1, 1, 1), ("T-SHIRT", 1, 1, 1)],
    profiles.external_id_twins: [("E1", 2, 1, 0), ("E2", 3, 2, 1)],
    profiles.daily_new_product_counts: [
        (DAY(2024, 1, 1), 2, 2, 2), (DAY(2024, 1, 2), 3, 2, 1), (DAY(2024, 1, 3), 3, 3, 0), (DAY(2024, 1, 4), 2, 2, 2),
    ],
    profiles.group_size_histogram: [(3, 1, 3), (2, 1, 2)],
    profiles.top_duplicate_keys: [
        (1, "A1-SHOES-Men", 3), (2, "E5-T-SHIRT-Men", 2), (3, "B2-BAGS-Women", 1), (4, "RED-BAGS-Women", 1), (5, "RED-BAGS-women", 1),
    ],
    feed_jobs.late_feed_rows: [(1, 20, T(2024, 1, 3, 9), DAY(2024, 1, 5), 2)],
    feed_jobs.feed_ops_summary: [
        (DAY(2024, 1, 5), "insert", 1, 1, 0), (DAY(2024, 1, 6), "insert", 1, 0, 0), (DAY(2024, 1, 5), "update", 1, 0, 0),
        (DAY(2024, 1, 5), "delete", 1, 0, 0), (DAY(2024, 1, 5), "other", 1, 0, 1),
    ],
    feed_jobs.feed_key_changes: [(5, "B2-BAGS-Women", "C3-BAGS-Women", 3)],
}


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_the_expected_rows(spark, folder, job):
    assert ordered(job(spark, folder).collect()) == ordered(EXPECTED[job])


def test_redeliveries(spark, folder):
    found = feed_jobs.feed_redeliveries(spark, folder)
    seconds = found.select("seq", "copies", F.unix_timestamp("first_arrival"), F.unix_timestamp("last_arrival")).collect()
    assert ordered(seconds) == [(1, 2, int(FEED[0][1].timestamp()), int(FEED[1][1].timestamp()))]


def test_twins_of_the_products_of_one_day(spark, folder):
    found = profiles.new_product_twins(spark, folder, DAY(2024, 1, 3)).collect()
    assert ordered(found) == [(3, "A1-SHOES-Men", 2, 1), (5, "B2-BAGS-Women", 0, None)]


def test_catalog_before_a_deletion(spark, folder):
    found = detection.catalog_as_of(spark, folder, T(2024, 1, 2, 23)).select("id", "deleted_at").collect()
    assert ordered(found) == [(i, None) for i in range(1, 6)]


def test_strict_not_in_is_empty_once_a_member_id_is_null(spark, folder):
    found = detection.unmarked_products_not_in(spark, folder, DAY(2024, 1, 5))
    assert found.collect() == []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert {r.id for r in detection.unmarked_products(spark, folder, DAY(2024, 1, 5)).collect()} == {6, 7, 8}
