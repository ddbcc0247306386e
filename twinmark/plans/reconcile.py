"""Bring stored suggestions in line with the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark.functions.business_time import ntz_literal
from twinmark.operators import catalog, detect, ids, skew, state
from twinmark.plans.suggest import PlannedRun


def compare(
    products: DataFrame, headers: DataFrame, members: DataFrame, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """``(title, product_id, action, external_id, first_seen)`` for each pair that is stored, due or both.

    Due are the live products whose key another live product shares. ``action``
    is 'keep' for pairs that are stored and due, 'add' if only due and 'drop'
    if only stored. Deleted member rows and those without a header do not count
    as stored.
    """
    keyed = detect.live_keyed(products)
    counts = keyed.groupBy("group_title").agg(F.count(F.lit(1)).alias("n_all"))
    shared = counts.where(F.col("n_all") >= 2).select("group_title")
    due = detect.expand_members(keyed, shared, counts, rows_per_task=rows_per_task).select(
        F.col("group_title").alias("title"), F.col("id").alias("product_id"), "external_id", F.lit(True).alias("_due")
    )
    stored = state.consolidate(headers, catalog.live(members), rows_per_task).select(
        "title", "product_id", "first_seen", F.lit(True).alias("_stored")
    )
    action = F.when(F.col("_stored").isNull(), "add").when(F.col("_due").isNull(), "drop").otherwise("keep")
    return due.join(stored, ["title", "product_id"], "full_outer").select(
        "title", "product_id", action.alias("action"), "external_id", "first_seen"
    )


def plan_reconciled(
    pairs: DataFrame, headers: DataFrame, run_ts: dt.datetime, rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK
) -> PlannedRun:
    """The state after applying ``pairs`` (see :func:`compare`): one header per title, each product once.

    A title keeps its latest header, which counts as updated only if the
    title's products changed; kept members keep the time they were first listed.
    """
    ts = ntz_literal(run_ts)
    titles = pairs.groupBy("title").agg(
        F.count_if(F.col("action") != "drop").alias("_n"), F.bool_or(F.col("action") != "keep").alias("_changed")
    )
    titles = titles.where(F.col("_n") > 0)
    latest = state.latest_header(headers).drop("headers")
    known = titles.join(latest, "title").withColumn("updated_at", F.when(F.col("_changed"), ts).otherwise(F.col("updated_at")))
    fresh = ids.assign_consecutive_ids(titles.join(latest, "title", "left_anti"), "title", ids.next_id_base(headers))
    columns = ["id", "title", "created_at", "updated_at"]
    titled = known.select(*columns).unionByName(
        fresh.withColumn("created_at", ts).withColumn("updated_at", ts).select(*columns)
    )
    hot = skew.hot_key_salts(titles, "title", "_n", rows_per_task=rows_per_task)
    kept = skew.salted_join(
        pairs.where(F.col("action") != "drop"), titled.select("title", F.col("id").alias(state.PDID)), "title", hot, "product_id"
    )
    first = F.coalesce("first_seen", ts)
    members = kept.select(
        state.PDID,
        "title",
        "product_id",
        "external_id",
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        first.alias("created_at"),
        first.alias("updated_at"),
    )
    return PlannedRun(titled, members)
