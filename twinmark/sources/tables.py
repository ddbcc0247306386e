"""Readers for the catalog, suggestion-state and feed tables.

Each reader checks the stored columns against the declared schema first
(a footer read, no data scan), rejects missing columns, then reads with the
declared schema so that types never drift with the files. Only the declared
columns are selected, so Parquet column pruning still applies downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from twinmark.sources import schemas

PRODUCTS = "products"
HEADERS = "product_duplicates"
MEMBERS = "product_duplicate_lists"
FEED = "product_feed"


class SchemaMismatch(ValueError):
    """Stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir`` (a ``name.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def validate_columns(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` if ``found`` lacks a declared column or types differ."""
    stored = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{what}: missing columns {missing}")
    wrong = [
        f"{f.name} ({stored[f.name].simpleString()} != {f.dataType.simpleString()})"
        for f in declared.fields
        if stored[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{what}: columns of another type {wrong}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after validating the stored columns."""
    validate_columns(spark.read.parquet(path).schema, schema, path)
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(nullable).parquet(path).select(*schema.fieldNames())


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, PRODUCTS), schemas.PRODUCTS)


def read_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, HEADERS), schemas.HEADERS)


def read_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, MEMBERS), schemas.MEMBERS)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, FEED), schemas.FEED)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` (for a first run with no stored state)."""
    return spark.createDataFrame([], schema)
