"""Comparison of two catalog exports against a dictionary, and the log of stream batches."""

from __future__ import annotations

import datetime as dt

from twinmark.operators import export_changes, feed
from twinmark.sources import schemas, tables

NOW, EARLIER = dt.datetime(2025, 1, 15, 6), dt.datetime(2024, 5, 1)


def by_dictionary(old, new, run_ts):
    """The records that turn ``old`` into ``new``, found id by id."""
    old, new = ({r.id: tuple(r)[1:] for r in rows} for rows in (old, new))
    found = set()
    for number in old.keys() | new.keys():
        before, after = old.get(number), new.get(number)
        if after is None:
            if before[5] is None:
                found.add((number, "delete", *[None] * 5, run_ts))
            continue
        if before is None or before[:5] != after[:5]:
            found.add((number, "insert" if before is None else "update", *after[:5], None))
        if (before[5] if before else None) != after[5]:
            found.add((number, "delete", *[None] * 5, after[5]))
    return found


def test_changes_between_exports(spark, odd_dir):
    odd = [
        (1, None, "a", "c", "Men", EARLIER, None), (2, "a", None, "c", "Men", EARLIER, None), (3, "x", "t", "c", "Men", None, EARLIER),
        (4, "x", "t", "c", "Men", None, None), (5, "x", "t", "c", "Men", EARLIER, EARLIER), (6, "x", "t", "c", "Men", EARLIER, None),
    ]
    later = [
        (1, "a", None, "c", "Men", EARLIER, None), (2, "a", None, "c", "Men", EARLIER, EARLIER), (3, "x", "t", "c", "Men", None, None),
        (6, "x", "t", "c", "men", EARLIER, NOW), (7, "x", None, None, None, None, None), (8, None, "t", "c", "Men", EARLIER, EARLIER),
    ]
    products, records = tables.read_products(spark, odd_dir), tables.read_feed(spark, odd_dir)
    cases = [
        (spark.createDataFrame(odd, schemas.PRODUCTS), spark.createDataFrame(later, schemas.PRODUCTS)),
        (products, feed.ingest(products, records).where("deleted_at is null or external_id is not null")),
    ]
    for old, new in cases:
        changed = export_changes.changes(old, new, NOW)
        rows = changed.collect()
        assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == by_dictionary(old.collect(), new.collect(), NOW)
        # Applied as a feed, the records lead from the old export to the new one.
        as_feed = export_changes.as_feed(changed, NOW)
        assert as_feed.select("seq").distinct().count() == len(rows)
        valid = as_feed.where("op = 'delete' or created_at is not null")
        kept = new.where("created_at is not null").select("id")
        applied = feed.ingest(old, valid).join(kept, "id", "left_semi")
        assert sorted(map(str, applied.collect())) == sorted(map(str, new.join(kept, "id", "left_semi").collect()))
