"""Every version of each product, as the feed changed it.

Per id, the catalog row and the feed records form one sequence ordered by
``seq``. Running ``last`` values give the product after each record, and a
record that leaves it different begins a version.

A product changed very often would put its whole sequence into one task. Its
sequence is therefore cut into blocks of ``rows_per_task`` sequence numbers,
and each block starts from a snapshot of the product before it. A snapshot
needs at most three records of every earlier block: the first and last one
that set values, and the last delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from twinmark.operators import feed, skew
from twinmark.sources import schemas

VALUES = schemas.PRODUCT_COLUMNS[1:]
COLUMNS = ["id", "version", *VALUES, "from_seq", "from_at", "to_seq"]
# Operation given to rows that hold a whole product: catalog rows and snapshots.
WHOLE = "whole"
# Block of catalog rows and of products that need no further blocks.
FIRST_BLOCK = -1


def _in_order(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.col("seq").asc_nulls_first())


def _with_product(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` plus ``product`` and ``before``: the values after and before each row, NULL while there is no product.

    A delete of an id that does not exist yet changes nothing.
    """
    order = _in_order(*keys)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    described = F.when(F.col("op") != "delete", F.struct(*feed.REPLACED))
    deletes = (F.col("op") == WHOLE) | ((F.col("op") == "delete") & F.col("described").isNotNull())
    product = F.struct(*[F.col(f"described.{c}") for c in feed.REPLACED], F.col("deletion.deleted_at"))
    return (
        rows.withColumn("described", F.last(described, ignorenulls=True).over(so_far))
        .withColumn("deletion", F.last(F.when(deletes, F.struct("deleted_at")), ignorenulls=True).over(so_far))
        .withColumn("product", F.when(F.col("described").isNotNull(), product))
        .withColumn("before", F.lag("product").over(order))
        .drop("described", "deletion")
    )


def _deciding_records(records: DataFrame) -> DataFrame:
    """Of each id and block the records that decide the product after the block."""
    row = F.struct(*[c for c in records.columns if c not in ("id", "block")])
    sets = F.when(F.col("op") != "delete", F.col("seq"))
    deletes = F.when(F.col("op") == "delete", F.col("seq"))
    ends = records.groupBy("id", "block").agg(
        F.array_distinct(F.array_compact(F.array(F.min_by(row, sets), F.max_by(row, sets), F.max_by(row, deletes)))).alias("rows")
    )
    return ends.select("id", "block", F.inline("rows"))


def _snapshots(rows: DataFrame) -> DataFrame:
    """The product before each block, for every id and block that has one, as a row of the block.

    ``rows`` are those of ids cut into blocks, catalog rows included.
    """
    thinned = _deciding_records(rows.where(F.col("block") != FIRST_BLOCK)).unionByName(
        rows.where(F.col("block") == FIRST_BLOCK)
    )
    blocks_before = F.lag("block").over(_in_order("id"))
    starts = _with_product(thinned, "id").withColumn("previous", blocks_before).where(F.col("previous") != F.col("block"))
    return starts.where(F.col("before").isNotNull()).select(
        "id",
        "block",
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(WHOLE).alias("op"),
        "before.*",
    )


def catalog_history(
    products: DataFrame, records: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """``(id, version, <values>, from_seq, from_at, to_seq)``: every version of each product.

    ``records`` is the feed as it arrived; invalid records and copies are left
    out. Catalog rows are version 1 with NULL ``from_seq``. ``to_seq`` is the
    ``from_seq`` of the next version, NULL for the latest. A record that changes
    no value begins no version.
    """
    base = products.select("id", *VALUES).withColumns(
        {"seq": F.lit(None).cast("long"), "arrived_at": F.lit(None).cast("timestamp"), "op": F.lit(WHOLE), "block": F.lit(FIRST_BLOCK).cast("long")}
    )
    changes = feed.valid_records(records).withColumn("block", F.lit(FIRST_BLOCK).cast("long")).select(*base.columns)
    per_id = records.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    hot = skew.hot_key_salts(per_id, "id", "_n", rows_per_task=rows_per_task).select("id", F.lit(True).alias("_hot")).checkpoint()
    if hot.isEmpty():
        return _numbered(_begun_versions(base.unionByName(changes))).select(*COLUMNS)
    busy = F.broadcast(hot)
    block = F.when(F.col("_hot"), F.floor(F.col("seq") / F.lit(rows_per_task))).otherwise(F.col("block"))
    rows = base.unionByName(changes.join(busy, "id", "left").withColumn("block", block).drop("_hot"))
    snapshots = _snapshots(rows.join(busy, "id", "left_semi"))
    begun = _begun_versions(rows.unionByName(snapshots)).checkpoint()
    return _joined_up(_numbered(begun), begun.join(busy, "id", "left_semi"))


def _begun_versions(rows: DataFrame) -> DataFrame:
    """Rows after which a product is new or differs, without the snapshots that blocks start from."""
    is_snapshot = (F.col("op") == WHOLE) & (F.col("block") != FIRST_BLOCK)
    changed = F.col("product").isNotNull() & ~F.col("product").eqNullSafe(F.col("before"))
    return (
        _with_product(rows, "id", "block")
        .where(changed & ~is_snapshot)
        .select("id", "block", "seq", "arrived_at", "product")
    )


def _numbered(begun: DataFrame) -> DataFrame:
    """Versions numbered within each id and block, each up to the next one there."""
    order = _in_order("id", "block")
    return begun.withColumns({"version": F.row_number().over(order), "to_seq": F.lead("seq").over(order)}).select(
        "id",
        F.col("version").cast("long"),
        "product.*",
        F.col("seq").alias("from_seq"),
        F.col("arrived_at").alias("from_at"),
        "to_seq",
        "block",
    )


def _joined_up(numbered: DataFrame, cut: DataFrame) -> DataFrame:
    """``numbered`` with the blocks of each id following on from each other; ``cut`` are versions of ids with blocks."""
    blocks = Window.partitionBy("id").orderBy("block")
    per_block = (
        cut.groupBy("id", "block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
        .select(
            "id",
            "block",
            F.sum("n").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
            F.lead("first_seq").over(blocks).alias("later_seq"),
        )
    )
    return numbered.join(per_block, ["id", "block"], "left").withColumns(
        {"version": F.col("version") + F.coalesce("earlier", F.lit(0)), "to_seq": F.coalesce("to_seq", "later_seq")}
    ).select(*COLUMNS)


def catalog_at(history: DataFrame, seq: int | Column) -> DataFrame:
    """The catalog after all feed records up to ``seq``, to repeat a run on it."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    current = F.col("to_seq").isNull() | (F.col("to_seq") > seq)
    return history.where(begun & current).select(*schemas.PRODUCT_COLUMNS)
