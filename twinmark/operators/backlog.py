"""How many duplicates the catalog held on each day, and how many were suggested."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinmark.functions.business_time import to_date
from twinmark.operators import catalog

MEASURES = ["products", "groups", "surplus", "suggested"]


def _key_changes(products: DataFrame, headers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(group_title, day, came, headed)``: net products that came to a key per day, and whether a header did.

    What happened before ``first`` counts on ``first``, so a key has at most one row per day of the range.
    """
    keyed = catalog.with_key(products).where(F.col("group_title").isNotNull() & F.col("created_at").isNotNull())
    created, deleted = F.to_date("created_at"), F.to_date("deleted_at")
    # A product gone by the end of the day it was listed on never counts.
    lasting = keyed.where(deleted.isNull() | (deleted > created))
    steps = F.array(
        F.struct(created.alias("on"), F.lit(1).alias("came")), F.struct(deleted.alias("on"), F.lit(-1).alias("came"))
    )
    moves = lasting.select("group_title", F.inline(steps)).where(F.col("on").isNotNull())
    titles = headers.select(
        F.col("title").alias("group_title"), F.to_date("created_at").alias("on"), F.lit(0).alias("came"), F.lit(True).alias("headed")
    )
    day = F.greatest(F.col("on"), F.lit(first))
    return (
        moves.withColumn("headed", F.lit(False))
        .unionByName(titles)
        .where(F.col("on") <= F.lit(last))
        .groupBy("group_title", day.alias("day"))
        .agg(F.sum("came").alias("came"), F.max("headed").alias("headed"))
    )


def _measures(size: Column, headed: Column) -> dict[str, Column]:
    group = size >= 2
    return {
        "products": size,
        "groups": group.cast("long"),
        "surplus": F.when(group, size - 1).otherwise(0),
        "suggested": (group & headed).cast("long"),
    }


def duplicate_backlog(products: DataFrame, headers: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """``(day, products, groups, surplus, suggested)`` for every date from ``first`` to ``last``.

    Days are judged at their end: the keyed products listed and not yet deleted
    then, the keys that two or more of them share, the products beyond one per
    such key, and the keys that some header names by then.

    Only days on which a key changes are worked on, and each adds the difference
    it makes; the last running sum is over one row per date.
    """
    first, last = to_date(first), to_date(last)
    order = Window.partitionBy("group_title").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        _key_changes(products, headers, first, last)
        .withColumns({"size": F.sum("came").over(so_far), "named": F.max("headed").over(so_far)})
        .select("group_title", "day", *[c.alias(name) for name, c in _measures(F.col("size"), F.col("named")).items()])
    )
    steps = states.select("day", *[(F.col(m) - F.lag(m, 1, 0).over(order)).alias(m) for m in MEASURES])
    per_day = steps.groupBy("day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    dates = products.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(m).over(until), F.lit(0)).cast("long").alias(m) for m in MEASURES]
    )
