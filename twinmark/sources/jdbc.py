"""Reading the catalog from the operational relational database over JDBC.

The read is split into ``num_partitions`` id ranges (``partitionColumn``), so
executors fetch in parallel and no single connection streams the whole
table. Types are declared (``customSchema``) and wall-clock timestamps are
read as ``timestamp_ntz`` so that the session time zone never shifts them.
Filters on plain columns (``deleted_at IS NULL``, ``created_at`` ranges) are
pushed into the database's WHERE clause; the match key itself is computed by
Spark after the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark.sources import schemas
from twinmark.sources.tables import validate_columns

# Declared column types of the products table for the JDBC reader.
PRODUCTS_DDL = (
    "id BIGINT, external_id STRING, tags STRING, category STRING, gender STRING, "
    "created_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ"
)


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest id, from one aggregate query run by the database."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) id_bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_products_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "products",
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The products table read in parallel id ranges, with the declared schema.

    ``bounds`` may be given to skip the MIN/MAX query. Rows outside the bounds
    are still read (the first and last ranges are open-ended).
    """
    props = dict(properties or {})
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table, props)
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", str(lo))
        .option("upperBound", str(max(hi, lo + 1)))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .option("customSchema", PRODUCTS_DDL)
        .option("preferTimestampNTZ", "true")
        .options(**props)
        .load()
    )
    validate_columns(df.schema, schemas.PRODUCTS, f"jdbc:{table}")
    return df.select(*[F.col(c).cast(schemas.PRODUCTS[c].dataType) for c in schemas.PRODUCT_COLUMNS])
