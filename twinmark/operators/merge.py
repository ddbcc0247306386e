"""Carry out stored merge suggestions on the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark.functions import keys
from twinmark.functions.business_time import ntz_literal
from twinmark.operators import catalog, skew, state
from twinmark.sources import schemas


def merge_suggested(
    products: DataFrame,
    headers: DataFrame,
    members: DataFrame,
    run_ts: str | dt.datetime,
    rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """``products`` plus ``merged_into``: one product of each suggested group stays, the others retire.

    Only live products merge that carry a marked, non-blank code and are listed,
    by a member row not deleted, under a header titled with their current key.
    The smallest id of a group stays; the others get ``deleted_at = run_ts``.
    """
    marked = catalog.live(products).where(F.trim(keys.strict_tag_code()) != "")
    listed = state.title_products(headers, catalog.live(members), rows_per_task).select(
        F.col("title").alias("group_title"), F.col("product_id").alias("id")
    )
    able = catalog.with_key(marked).select("group_title", "id").join(listed, ["group_title", "id"], "left_semi")
    groups = able.groupBy("group_title").agg(F.min("id").alias("merged_into"), F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    hot = skew.hot_key_salts(groups, "group_title", "_n", rows_per_task=rows_per_task)
    retired = skew.salted_join(able, groups.drop("_n"), "group_title", hot, "id").where(F.col("id") != F.col("merged_into"))
    deleted_at = F.when(F.col("merged_into").isNotNull(), ntz_literal(run_ts)).otherwise(F.col("deleted_at"))
    return (
        products.join(retired.select("id", "merged_into"), "id", "left")
        .withColumn("deleted_at", deleted_at)
        .select(*schemas.PRODUCT_COLUMNS, "merged_into")
    )
