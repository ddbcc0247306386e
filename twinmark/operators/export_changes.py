"""What changed between two exports of the catalog, as a product feed.

For source systems that deliver no feed: yesterday's and today's export are
compared by a short digest of every row, and only rows that differ are read in
full. The records can be applied by the feed jobs.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark.functions.business_time import BUSINESS_ZONE, ntz_literal
from twinmark.operators.feed import REPLACED
from twinmark.sources import schemas


def _digests(products: DataFrame, side: str) -> DataFrame:
    # NULLs are left out by the hash, so their places go in as well.
    digest = F.xxhash64(*REPLACED, *[F.col(c).isNull() for c in REPLACED])
    return products.select("id", digest.alias(f"{side}_digest"), F.col("deleted_at").alias(f"{side}_deleted"), F.lit(True).alias(side))


def changes(old: DataFrame, new: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``(id, op, external_id, tags, category, gender, created_at, deleted_at)``, at most two records per id.

    ``insert`` and ``update`` carry the new values. ``delete`` sets ``deleted_at``
    wherever it changed, back to NULL too. A product that the new export lacks is
    deleted at ``run_ts`` unless it was deleted before. NULL equals NULL.
    """
    both = _digests(old, "old").join(_digests(new, "new"), "id", "full_outer")
    in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    written = F.when(~in_old, "insert").when(in_new & (F.col("old_digest") != F.col("new_digest")), "update")
    deleted = F.when(in_new, ~F.col("old_deleted").eqNullSafe(F.col("new_deleted"))).otherwise(F.col("old_deleted").isNull())
    found = both.select(
        "id",
        written.alias("op"),
        deleted.alias("_deleted"),
        F.when(in_new, F.col("new_deleted")).otherwise(ntz_literal(run_ts)).alias("_deleted_at"),
    )
    values = new.select("id", *REPLACED).join(found.where(F.col("op").isNotNull()).select("id", "op"), "id")
    upserts = values.select("id", "op", *REPLACED, F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
    nothing = [F.lit(None).cast(schemas.PRODUCTS[c].dataType).alias(c) for c in REPLACED]
    deletes = found.where("_deleted").select("id", F.lit("delete").alias("op"), *nothing, F.col("_deleted_at").alias("deleted_at"))
    return upserts.unionByName(deletes)


def as_feed(changed: DataFrame, run_ts: dt.datetime, first_seq: int = 1) -> DataFrame:
    """:func:`changes` in the form of the product feed, all arriving at ``run_ts``.

    Sequence numbers follow the ids, a delete after the other record of its id, and
    start at ``first_seq`` or above; the next export has to start past the largest.
    """
    seq = F.lit(first_seq) + 2 * F.col("id") + (F.col("op") == "delete").cast("long")
    arrived = F.lit(run_ts.replace(tzinfo=ZoneInfo(BUSINESS_ZONE)))
    return changed.withColumns({"seq": seq, "arrived_at": arrived}).select(*schemas.FEED.fieldNames())
