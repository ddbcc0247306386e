"""Product versions, catalog cleaning and the duplicate backlog, on hand-made rows and against their laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from twinmark.jobs import detection, runs
from twinmark.operators import backlog, cleaning, feed, history
from twinmark.sources import schemas, tables

DAY = dt.datetime(2024, 3, 1)


def product(id, tags="ProductID: A", category="Shoes", gender="Men", created_at=DAY, deleted_at=None):
    return (id, f"x{id}", tags, category, gender, created_at, deleted_at)


def products_of(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def made_up_feed(spark, rng, records, ids):
    """A made-up feed with deletes of unknown ids, records that change nothing and one id that changes all the time."""
    rows = []
    for seq in range(records):
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        id = rng.choice([1, 1, 1, rng.randrange(ids)])
        at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=seq)
        gone = DAY + dt.timedelta(days=rng.randrange(2)) if op == "delete" else None
        values = (None,) * 5 if op == "delete" else product(id, gender=rng.choice(["Men", "men", None]))[1:6]
        rows += [(seq, at, op, id, *values, gone)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return spark.createDataFrame(rows, schemas.FEED)


@pytest.mark.parametrize("rows_per_task", [1, 7])
def test_versions_do_not_depend_on_how_busy_products_are_cut(spark, rows_per_task):
    rng = random.Random(rows_per_task)
    base = products_of(spark, [product(i) for i in range(0, 12, 2)])
    records = made_up_feed(spark, rng, 120, 12).checkpoint()
    whole = history.catalog_history(base, records).collect()
    cut = history.catalog_history(base, records, rows_per_task).collect()
    assert sorted(map(str, cut)) == sorted(map(str, whole))
    assert max(r.version for r in whole) > 10


def test_each_past_catalog_can_be_looked_up(spark, odd_dir):
    base, records = tables.read_products(spark, odd_dir), tables.read_feed(spark, odd_dir)
    versions = history.catalog_history(base, records).checkpoint()
    last = records.agg({"seq": "max"}).first()[0]
    for seq in (-1, last // 3, last):
        expected = feed.ingest(base, records.where(f"seq <= {seq}"))
        found = history.catalog_at(versions, seq)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_history_of_empty_tables(spark):
    none = tables.empty(spark, schemas.FEED)
    assert history.catalog_history(tables.empty(spark, schemas.PRODUCTS), none).isEmpty()
    only = history.catalog_history(products_of(spark, [product(3)]), none).collect()
    assert [(r.id, r.version, r.from_seq, r.to_seq) for r in only] == [(3, 1, None, None)]


def test_tags_are_cleaned_part_by_part(spark):
    cases = {
        " productid:a b ,x": "ProductID: a b,x",
        "new, PRODUCTID:  Z9": "new,ProductID: Z9",
        "ParentProductID: x, y ,": "ParentProductID: x, y ,",
        "ProductID:": "ProductID: ",
        "ProductID : a": "ProductID : a",
        "\tProductID: a": "\tProductID: a",
        "": "",
        ",,": ",,",
        None: None,
        "t," * 50_000 + "productID:q": "t," * 50_000 + "ProductID: q",
    }
    rows = spark.createDataFrame([(t,) for t in cases], "tags string")
    for r in rows.select("tags", cleaning.clean_tags().alias("clean")).collect():
        assert r.clean == cases[r.tags]


def test_most_frequent_spelling_wins_and_ties_take_the_smallest(spark):
    values = ["Bags ", "Bags", "bags", "BAGS", "bags ", "Straße", "STRASSE", None, "  ", ""]
    rows = products_of(spark, [product(i, category=v) for i, v in enumerate(values)])
    found = {r.category: r.usual for r in cleaning.spellings(rows, "category").collect()}
    assert found == {
        "Bags ": "Bags", "Bags": "Bags", "bags": "Bags", "BAGS": "Bags", "bags ": "Bags",
        "Straße": "STRASSE", "STRASSE": "STRASSE", "  ": "", "": "",
    }


def test_clean_catalog_is_stable_and_read_by_matching_jobs(spark, odd_dir, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    cleaned = runs.clean_catalog(spark, odd_dir, once)
    again = runs.clean_catalog(spark, once, twice)
    assert again.exceptAll(cleaned).isEmpty() and cleaned.exceptAll(again).isEmpty()
    before = detection.duplicate_members(spark, odd_dir).count()
    assert detection.duplicate_members(spark, once).count() > before


def test_backlog_judges_days_at_their_end(spark):
    midnight = dt.datetime(2024, 3, 3)
    rows = products_of(
        spark,
        [
            product(1, created_at=dt.datetime(2023, 1, 1)),
            product(2, created_at=DAY + dt.timedelta(hours=9), deleted_at=midnight),
            product(3, created_at=midnight),
            product(4, created_at=midnight, deleted_at=midnight + dt.timedelta(hours=1)),
            product(5, created_at=None),
            product(6, created_at=midnight, gender=None),
            product(7, created_at=midnight, deleted_at=DAY),
        ],
    )
    headers = spark.createDataFrame(
        [(1, "A-SHOES-Men", dt.datetime(2024, 3, 2, 0, 5), midnight), (2, "unknown", DAY, DAY)], schemas.HEADERS
    )
    found = backlog.duplicate_backlog(rows, headers, "2024-02-29", "2024-03-04").orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 0, 0, 0), (2, 1, 1, 0), (2, 1, 1, 1), (2, 1, 1, 1), (2, 1, 1, 1)]
    none = backlog.duplicate_backlog(rows.limit(0), headers, "2024-03-01", "2024-03-02").collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, 0, 0)] * 2
