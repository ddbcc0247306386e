"""Declared schemas of the catalog, the suggestion state and the product feed."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("external_id", T.StringType(), True),
        T.StructField("tags", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("deleted_at", T.TimestampNTZType(), True),
    ]
)

# Suggestion headers: one row per (title, run) that wrote it.
HEADERS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]
)

# Suggestion members: one row per (header, product) written.
MEMBERS = T.StructType(
    [
        T.StructField("product_duplicate_id", T.LongType(), False),
        T.StructField("external_id", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("deleted_at", T.TimestampNTZType(), True),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]
)

FEED = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("op", T.StringType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("external_id", T.StringType(), True),
        T.StructField("tags", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("deleted_at", T.TimestampNTZType(), True),
    ]
)

PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
HEADER_COLUMNS = [f.name for f in HEADERS.fields]
MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]
FEED_COLUMNS = [f.name for f in FEED.fields]
