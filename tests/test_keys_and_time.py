"""Match-key expressions and business-time conversions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinmark.functions import business_time, keys

# tags, expected upper-cased code
TAG_CASES = [
    ("sale,ProductID: a1,red", "A1"),  # normal case
    ("ProductID: zz,ProductID: a1", "A1"),  # last marker wins
    ("promo,blue", "PROMO"),  # no marker: first tag is used
    ("promo,productid: x9", "PROMO"),  # marker is case-sensitive
    ("ProductID:a1", "PRODUCTID:A1"),  # marker needs its space
    ("ProductID:  a1 ,x", " A1 "),  # no trimming
    ("ParentProductID: p7,x", "P7"),  # marker inside a longer word
    ("ProductID: ,x", ""),  # empty code is a valid code
    ("", ""),  # empty input
    (None, None),  # NULL propagates
]


def test_tag_code_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TAG_CASES], "tags string")
    got = [r[0] for r in df.select(F.upper(keys.tag_code())).collect()]
    assert got == [want for _, want in TAG_CASES]


def test_match_key_nulls_case_and_unicode(spark):
    rows = [
        ("ProductID: a1", "shoes", "Men", "A1-SHOES-Men"),
        ("ProductID: a1", "shoes", "men ", "A1-SHOES-men "),  # gender keeps case and spaces
        ("ProductID: straße", "Maß", "Kids", "STRASSE-MASS-Kids"),  # full Unicode upper-casing
        ("ProductID: e5-t", "shirt", "Men", "E5-T-SHIRT-Men"),  # '-' is not escaped
        (None, "shoes", "Men", None),
        ("ProductID: a1", None, "Men", None),
        ("ProductID: a1", "shoes", None, None),
    ]
    df = spark.createDataFrame(rows, "tags string, category string, gender string, want string")
    for r in df.select(keys.match_key().alias("k"), "want").collect():
        assert r.k == r.want


def test_strict_marker_and_null_cause(spark):
    df = spark.createDataFrame(
        [("promo,blue", "a", "Men"), ("x,ProductID: q", "a", "Men"), (None, "a", "Men"), ("t", None, None)],
        "tags string, category string, gender string",
    )
    got = df.select(keys.strict_tag_code().alias("c"), keys.null_key_cause().alias("cause")).collect()
    assert [(r.c, r.cause) for r in got] == [(None, None), ("q", None), (None, "tags"), (None, "category")]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_business_date_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        instants = spark.createDataFrame(
            [(dt.datetime(2025, 1, 1, 16, 59, 59),), (dt.datetime(2025, 1, 1, 17, 5, 0),)],
            T.StructType([T.StructField("utc_wall", T.TimestampNTZType())]),
        ).select(F.to_utc_timestamp(F.col("utc_wall").cast("timestamp"), "UTC").alias("arrived_at"))
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = instants.select(
            business_time.business_ts("arrived_at").alias("ts"),
            business_time.business_date("arrived_at").alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.ts, r.d) for r in got] == [
        (dt.datetime(2025, 1, 1, 23, 59, 59), dt.date(2025, 1, 1)),
        (dt.datetime(2025, 1, 2, 0, 5, 0), dt.date(2025, 1, 2)),
    ]


def test_ntz_literal_is_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        got = spark.range(1).select(business_time.midnight("2024-01-03").alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2024, 1, 3, 0, 0)
