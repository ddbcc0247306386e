"""Joins that stay balanced when one match key holds a large share of the rows.

A product whose tags lack the code marker takes its first tag as the code, so
a single key can hold a large fraction of the catalog. A plain shuffle join on
that key sends all of its rows to one task. Here the hot keys are found from
counts that the caller already aggregated (map-side partial aggregation, so the
counting itself is not skewed) and each hot key is spread over several salt
buckets:

* the large side gets ``salt = pmod(xxhash64(id), salts_of_key)`` (0 for keys
  that are not hot), tagged through a broadcast of the hot-key table;
* the one-row-per-key side is replicated once per salt for hot keys only;
* the join runs on ``(key, salt)``.

The broadcast hot-key table has a proven size bound: it keeps at most the
``max_hot_keys`` largest keys above ``rows_per_task`` (a per-partition top-k,
so only that many rows per partition are ever collected), however large the
data grows. Keys past that bound hold fewer rows than the smallest kept key
and are left to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = "_salts"
SALT = "_salt"

# Rows a single task should handle for one key before the key is split.
DEFAULT_ROWS_PER_TASK = 1_000_000
# Upper bound on the number of keys treated as hot (the broadcast table size).
DEFAULT_MAX_HOT_KEYS = 10_000


def hot_key_salts(
    counts: DataFrame,
    key: str,
    count_col: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """``(key, _salts)`` for keys whose count needs more than one task.

    ``counts`` holds one row per key. At most ``max_hot_keys`` keys (the
    largest, ties by key) are returned, each with ``ceil(count / rows_per_task)``
    salts.
    """
    over = counts.where(F.col(count_col) > rows_per_task)
    top = over.orderBy(F.desc(count_col), key).limit(max_hot_keys)
    return top.select(key, F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias(SALTS))


def _salt_for(row_id: Column) -> Column:
    return F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(row_id), F.col(SALTS)).cast("int")
    )


def salted_join(
    big: DataFrame,
    per_key: DataFrame,
    key: str,
    hot: DataFrame,
    row_id: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``per_key`` (one row per ``key``) with hot keys split by salt.

    ``how`` is ``inner`` or ``left`` (attach ``per_key`` columns), ``left_semi``
    or ``left_anti`` (filter). Every salt of a hot key is present on the
    replicated side, so each row meets its key's partner exactly once.
    ``hot`` comes from :func:`hot_key_salts` and is broadcast. ``tasks`` sets how
    many tasks share the join, by default Spark decides.
    """
    hot_b = F.broadcast(hot.select(key, SALTS))
    tagged = big.join(hot_b, key, "left").withColumn(SALT, _salt_for(F.col(row_id))).drop(SALTS)
    replicated = (
        per_key.join(hot_b, key, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)))
        .drop(SALTS)
    )
    if how in ("left_semi", "left_anti"):
        replicated = replicated.select(key, SALT)
    if tasks:
        tagged, replicated = tagged.repartition(tasks, key, SALT), replicated.repartition(tasks, key, SALT)
    return tagged.join(replicated, [key, SALT], how).drop(SALT)
