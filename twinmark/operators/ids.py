"""Consecutive surrogate ids for new headers, assigned without a single-task window.

A ``row_number()`` over the whole table would send every title to one task.
Instead the titles are range-partitioned and sorted, checkpointed (so that
partition contents and order are fixed if a task is re-run), numbered inside
each partition with ``monotonically_increasing_id`` (partition index in the
upper bits, row index in the lower 33), and shifted by the cumulative size of
the preceding partitions. The offsets table has one row per partition, a
bound that does not grow with the data, so it is broadcast. The ids follow
global title order and continue after the previous maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinmark import session

_ROW_BITS = 33


def next_id_base(headers: DataFrame, id_col: str = "id") -> Column:
    """Scalar subquery: the largest existing id, 0 when there is none."""
    return headers.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def assign_consecutive_ids(
    rows: DataFrame,
    order_col: str,
    base: Column,
    id_col: str = "id",
) -> DataFrame:
    """``rows`` plus ``id_col`` = ``base + 1 ...`` in ``order_col`` order, consecutive.

    ``rows`` must hold one row per ``order_col`` value. ``base`` is a scalar
    column, typically :func:`next_id_base`.
    """
    session.checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(order_col).sortWithinPartitions(order_col).checkpoint()
    mid = ranged.withColumn("_mid", F.monotonically_increasing_id())
    numbered = mid.select(
        "*",
        F.shiftright("_mid", _ROW_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_local"),
    ).drop("_mid")
    preceding = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(preceding), F.lit(0)).alias("_offset"))
    )
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (base + F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_pid", "_local", "_offset")
    )
