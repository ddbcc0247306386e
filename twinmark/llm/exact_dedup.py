"""Exact duplicates by sorting contents, in DataFrame operations only.

Rows are range-partitioned by their normalised text at sampled splitters and
sorted, which places equal texts next to each other; the window over equal
neighbours compares whole texts and keeps the smallest id.

A text that holds more than :data:`HOT_SHARE` of all rows would fill a range of its
own. Its copies are dealt into as many parts as that takes, by a hash of their ids,
and sorted part by part; the small results of these parts are then put together.

Texts are equal when identical after every run of white space (space, tab,
line feed, vertical tab, form feed, carriage return) becomes one space. A null
text counts as empty. Repeated rows with one id form one group of that id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinmark.llm import columns

# Share of all rows from which on the copies of a text are sorted in parts.
HOT_SHARE = 0.001


def normalised(text: Column) -> Column:
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(text, F.lit("")))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, text_sha256)``, one row per row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    sizes = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    limit = docs.select(F.greatest(F.lit(2), F.count(F.lit(1)) * HOT_SHARE)).scalar()
    hot = sizes.where(F.col("_n") > limit).select("_hash", F.ceil(F.col("_n") / limit).alias("_parts"))

    # Splitters are the first characters and the hash, so that a sample of them stays small.
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("_id"), F.col("_parts")))
    keys = ["_head", "_hash", "_parts", "_part"]
    dealt = rows.join(F.broadcast(hot), "_hash", "left").withColumns({"_head": F.substring("_text", 1, 32), "_part": part})
    same = Window.partitionBy(*keys, "_text").orderBy(F.asc_nulls_last("_id"))
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = dealt.repartitionByRange(*keys).select(
        "_id",
        "_parts",
        F.first("_id").over(same).alias("_keep"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.sha2("_text", 256).alias("_digest"),
    )
    # The runs of a frequent text, one per part, are put together; there are few such texts.
    joined = runs.where(F.col("_parts").isNotNull()).groupBy(F.col("_digest").alias("_of")).agg(
        F.struct(F.min("_keep").alias("keep"), F.count(F.lit(1)).alias("n")).alias("_all")
    )
    own = F.struct(F.col("_keep").alias("keep"), F.col("_n").alias("n"))
    return (
        runs.join(F.broadcast(joined), F.col("_digest") == F.col("_of"), "left")
        .withColumn("_group", F.coalesce("_all", own))
        .select(
            F.col("_id").alias(id_col),
            F.col("_group.keep").alias("keep_id"),
            F.col("_group.n").alias("group_size"),
            F.col("_digest").alias("text_sha256"),
        )
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text: the one with the smallest id. Of equal rows with that id one stays."""
    groups = duplicate_groups(docs, id_col, text_col)
    digest, place, gone, gone_text = columns.unused(docs, "_digest", "_place", "_gone", "_gone_text")
    dropped = groups.where(~F.col(id_col).eqNullSafe(F.col("keep_id"))).select(F.col(id_col).alias(gone), F.col("text_sha256").alias(gone_text))
    text = F.sha2(normalised(F.col(text_col)), 256)
    kept = docs.withColumn(digest, text).join(
        dropped.distinct(), F.col(id_col).eqNullSafe(F.col(gone)) & (F.col(digest) == F.col(gone_text)), "left_anti"
    )
    same = Window.partitionBy(id_col, digest).orderBy(id_col)
    return kept.withColumn(place, F.row_number().over(same)).where(F.col(place) == 1).drop(place, digest)
