"""The product feed: validation, de-duplication and application to the catalog.

Applying records per id in ``seq`` order is expressed as one aggregation per
id instead of an ordered loop:

* insert/update replace the descriptive columns, so the last one by ``seq``
  (``max_by``) decides them;
* delete sets ``deleted_at`` and update keeps it, so the last delete decides
  ``deleted_at``;
* an id not in the catalog exists from its first insert/update on, so a
  delete only counts for it when it comes after that first record.

The result is therefore independent of batch boundaries and arrival order,
which is what lets the streaming upkeep apply each micro-batch exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark.functions import keys
from twinmark.functions.business_time import business_date, business_ts
from twinmark.sources import schemas

# Operations a valid feed record may carry, spelled exactly.
VALID_OPS = ["insert", "update", "delete"]
UPSERT_OPS = ["insert", "update"]
# Descriptive columns an insert or update replaces.
REPLACED = ["external_id", "tags", "category", "gender", "created_at"]


def one_per_seq(feed: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a ``seq`` are copies of one record."""
    return feed.dropDuplicates(["seq"])


def rejection_reason(
    op: str = "op", id_col: str = "id", created_at: str = "created_at"
) -> F.Column:
    """First applicable reason a record is invalid: 'null_id', 'bad_op', 'null_created_at'; else NULL."""
    o = F.col(op)
    return (
        F.when(F.col(id_col).isNull(), F.lit("null_id"))
        .when(o.isNull() | ~o.isin(*VALID_OPS), F.lit("bad_op"))
        .when(o.isin(*UPSERT_OPS) & F.col(created_at).isNull(), F.lit("null_created_at"))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", rejection_reason())


def valid_records(feed: DataFrame) -> DataFrame:
    """Valid records, one per ``seq``."""
    return with_reason(one_per_seq(feed)).where(F.col("reason").isNull()).drop("reason")


def quarantine(feed: DataFrame) -> DataFrame:
    """``(seq, id, op, arrived_at, reason)``: invalid records, one per ``seq``."""
    return (
        with_reason(one_per_seq(feed))
        .where(F.col("reason").isNotNull())
        .select("seq", "id", "op", "arrived_at", "reason")
    )


def valid_inserts(feed: DataFrame) -> DataFrame:
    """Valid insert records (op exactly 'insert', id and created_at set), one per ``seq``."""
    return valid_records(feed).where(F.col("op") == "insert")


def fold_changes(changes: DataFrame) -> DataFrame:
    """Per id: the last upsert's columns, the first upsert's seq and the last delete.

    ``changes`` are valid records; copies of a seq do no harm. Partial aggregation per id.
    """
    up = F.when(F.col("op").isin(*UPSERT_OPS), F.col("seq"))
    dele = F.when(F.col("op") == "delete", F.col("seq"))
    return changes.groupBy("id").agg(
        F.max_by(F.struct(*REPLACED), up).alias("last_up"),
        F.max(up).alias("last_up_seq"),
        F.min(up).alias("first_up_seq"),
        F.max(dele).alias("last_del_seq"),
        F.max_by(F.col("deleted_at"), dele).alias("last_del_at"),
        F.max("seq").alias("last_seq"),
    )


def merge_folded(folded: DataFrame) -> DataFrame:
    """One row per id from several foldings of parts of a feed, in any order and with records in common."""
    return folded.groupBy("id").agg(
        F.max_by("last_up", "last_up_seq").alias("last_up"),
        F.max("last_up_seq").alias("last_up_seq"),
        F.min("first_up_seq").alias("first_up_seq"),
        F.max("last_del_seq").alias("last_del_seq"),
        F.max_by("last_del_at", "last_del_seq").alias("last_del_at"),
        F.max("last_seq").alias("last_seq"),
    )


def apply_folded(products: DataFrame, folded: DataFrame) -> DataFrame:
    """Catalog after applying ``folded`` changes (see :func:`fold_changes`) by id.

    One full outer join on ``id``: untouched products pass through, touched
    ones take the folded values, new ids appear from their first upsert.
    """
    base = products.select(*schemas.PRODUCT_COLUMNS).withColumn("_base", F.lit(True))
    j = base.join(folded, "id", "full_outer")
    in_base = F.col("_base").isNotNull()
    has_up = F.col("first_up_seq").isNotNull()
    has_del = F.col("last_del_seq").isNotNull()
    delete_counts = in_base | (has_up & (F.col("last_del_seq") > F.col("first_up_seq")))
    deleted_at = F.when(has_del & delete_counts, F.col("last_del_at")).otherwise(
        F.when(in_base, F.col("deleted_at"))
    )
    cols = [
        F.when(has_up, F.col(f"last_up.{c}")).otherwise(F.col(c)).alias(c) for c in REPLACED
    ]
    return j.where(in_base | has_up).select("id", *cols, deleted_at.alias("deleted_at")).select(
        *schemas.PRODUCT_COLUMNS
    )


def ingest(products: DataFrame, feed: DataFrame) -> DataFrame:
    """The catalog after applying every valid feed record per id in ``seq`` order."""
    return apply_folded(products, fold_changes(valid_records(feed)))


def key_changes(products: DataFrame, feed: DataFrame) -> DataFrame:
    """``(id, old_title, new_title, last_seq)``: ids present before and after whose key the feed changes."""
    folded = fold_changes(valid_records(feed))
    touched = products.join(folded.select("id"), "id", "left_semi")
    after = apply_folded(touched, folded)
    before = touched.select("id", keys.match_key().alias("old_title"))
    after_keys = after.select("id", keys.match_key().alias("new_title"))
    return (
        before.join(after_keys, "id")
        .join(folded.select("id", "last_seq"), "id")
        .where(~F.col("old_title").eqNullSafe(F.col("new_title")))
        .select("id", "old_title", "new_title", "last_seq")
    )


def business_dates(feed: DataFrame) -> DataFrame:
    """``(seq, arrived_at, business_ts, business_date, window_start)`` per distinct seq."""
    return one_per_seq(feed).select(
        "seq",
        "arrived_at",
        business_ts("arrived_at").alias("business_ts"),
        business_date("arrived_at").alias("business_date"),
        F.date_sub(business_date("arrived_at"), 1).alias("window_start"),
    )


def late_rows(feed: DataFrame) -> DataFrame:
    """``(seq, id, created_at, arrival_date, lag_days)``: inserts that arrived after their listing day."""
    rows = one_per_seq(feed).where(
        (F.col("op") == "insert") & F.col("id").isNotNull() & F.col("created_at").isNotNull()
    )
    arrival = business_date("arrived_at")
    lag = F.datediff(arrival, F.to_date(F.col("created_at")))
    return rows.where(lag >= 1).select(
        "seq", "id", "created_at", arrival.alias("arrival_date"), lag.cast("int").alias("lag_days")
    )


def redeliveries(feed: DataFrame) -> DataFrame:
    """``(seq, copies, first_arrival, last_arrival)`` for seq values delivered more than once."""
    return (
        feed.groupBy("seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def ops_summary(feed: DataFrame) -> DataFrame:
    """``(arrival_date, op_group, records, redelivered, null_ids)`` per arrival day and operation."""
    per_seq = feed.groupBy("seq").agg(
        F.first("arrived_at").alias("arrived_at"),
        F.first("op", ignorenulls=False).alias("op"),
        F.first("id", ignorenulls=False).alias("id"),
        F.count(F.lit(1)).alias("copies"),
    )
    op_group = F.when(F.col("op").isin(*VALID_OPS), F.col("op")).otherwise(F.lit("other"))
    return per_seq.groupBy(
        business_date("arrived_at").alias("arrival_date"), op_group.alias("op_group")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    )


def new_product_counts(inserts: DataFrame) -> DataFrame:
    """``(arrival_date, inserts, late)`` from valid inserts, one per seq."""
    dated = inserts.withColumn("arrival_date", business_date("arrived_at"))
    return dated.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("inserts"),
        F.count_if(F.to_date(F.col("created_at")) < F.col("arrival_date")).alias("late"),
    )


def lowest_seq_per_id(inserts: DataFrame) -> DataFrame:
    """Of several inserts of an id the one with the lowest seq, as a product row plus ``seq``."""
    first = inserts.groupBy("id").agg(F.min_by(F.struct(*schemas.PRODUCT_COLUMNS[1:], "seq"), F.col("seq")).alias("r"))
    return first.select("id", "r.*")


def first_inserts(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Valid inserts of ids not in ``products``, the lowest seq per id, as product rows plus ``seq``."""
    return lowest_seq_per_id(valid_inserts(feed).join(products.select("id"), "id", "left_anti"))
