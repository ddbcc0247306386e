"""Mix document sources to target weights by systematic sampling.

Each source has a target in words. Within a source every document is expected
equally often, ``target / source words`` times; the expected copies are summed
along the source's documents, one random offset is added, and a document comes
out once per integer boundary that its part of the sum crosses. Documents are
ordered by size, so long and short ones are drawn in proportion and the words
taken come close to the target. In a source of few documents one long text still
weighs much: of several random offsets each source takes the one that comes nearest.

The positions come from one range-partitioned sort of ids and sizes (no text),
so a source that holds most of the rows is spread over many tasks.

A null text has size 0. A null source is a source of its own, the last one. A
source without words gets the target 0 and gives no document.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinmark import session
from twinmark.llm import columns
from twinmark.operators import ids

# Words of the mix in proportion to all words, and most copies of a source.
TOTAL_SHARE = Fraction(3, 2)
MAX_REPEATS = 2
# Weights given to the sources in order, from the start again after the last.
WEIGHTS = (3, 1, 2)
# Random offsets that every source chooses from.
OFFSETS = 32

# Expected copies are summed in units of 2**-_STEP_BITS, as integers, so re-runs agree.
_STEP_BITS = 24
_ROW_BITS = 33


def targets(totals: DataFrame, weights: Sequence[int], total_share: Fraction, max_repeats: int) -> DataFrame:
    """``totals``, one row ``(_of, _source_size)`` per source, plus ``_target``.

    Sources take ``weights`` in code-point order, null last. The words of the mix are
    shared by weight; a source stops at ``max_repeats`` times its size and the rest is
    shared anew, until no source is above.
    """
    # The prefix puts the null source behind all others.
    name = F.coalesce(F.concat(F.lit("a"), F.col("_of")), F.lit("b"))
    numbered = ids.assign_consecutive_ids(totals.withColumn("_name", name), "_name", F.lit(-1), id_col="_place")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("_place") % len(weights) + 1).cast("int"))
    sources = numbered.select(*totals.columns, weight.alias("_weight"), (max_repeats * F.col("_source_size")).alias("_most")).checkpoint()

    # Words per unit of weight. It only rises, and each round fills at least one more source or is the last.
    level, full = 0.0, -1
    while True:
        above = F.col("_weight") * F.lit(level) > F.col("_most")
        words, filled, n_full, open_weight = sources.agg(
            F.sum("_source_size"), F.sum(F.when(above, F.col("_most"))), F.count_if(above), F.sum(F.when(~above, F.col("_weight")))
        ).first()
        if n_full == full or not open_weight:
            break
        full, level = n_full, float((total_share * words - (filled or 0)) / open_weight)
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.lit(level))
    return sources.select(*totals.columns, target.alias("_target"))


def with_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, source, size)`` with the number of words of every whole text."""
    size = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    return docs.select(F.col(id_col), F.col(source_col), size.cast("long").alias("size"))


def copies(
    sized: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    total_share: Fraction = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``(id, source, size, source_size, target, copies)``, one row per row of ``sized``.

    ``sized`` has an id, a source and a ``size``.
    """
    session.checkpoint_root(sized.sparkSession)
    rows = sized.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col("size").alias("_size")).checkpoint()
    totals = rows.groupBy(F.col("_source").alias("_of")).agg(F.sum("_size").alias("_source_size"))
    step = F.when(F.col("_source_size") > 0, F.round(F.col("_target") / F.col("_source_size") * 2**_STEP_BITS)).otherwise(0)
    plan = targets(totals, weights, total_share, max_repeats).withColumn("_step", step.cast("long"))

    order = ["_source", "_size", "_id"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    numbered = placed.withColumn("_mid", F.monotonically_increasing_id()).select(
        *order, F.shiftright("_mid", _ROW_BITS).alias("_part"), F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_row")
    )
    # One row per partition and source: where the source's rows begin there, and how many came before.
    earlier = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        numbered.groupBy(F.col("_part").alias("_p"), F.col("_source").alias("_s"))
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select("_p", "_s", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
        .join(plan, F.col("_s").eqNullSafe(F.col("_of")))
    )
    joined = numbered.join(begins, (F.col("_part") == F.col("_p")) & F.col("_source").eqNullSafe(F.col("_s")))
    place = F.col("_row") + F.col("_shift")

    def crossed(offset: Column) -> Column:
        return F.shiftright((place + 1) * F.col("_step") + offset, _STEP_BITS) - F.shiftright(
            place * F.col("_step") + offset, _STEP_BITS
        )

    draw = random.Random(seed)
    offsets = [draw.randrange(2**_STEP_BITS) for _ in range(OFFSETS)]
    words = joined.groupBy(F.col("_source").alias("_from")).agg(
        F.first("_target").alias("_goal"), *[F.sum(F.col("_size") * crossed(F.lit(o))).alias(f"_w{i}") for i, o in enumerate(offsets)]
    )
    misses = [F.struct(F.abs(F.col(f"_w{i}") - F.col("_goal")), F.lit(o).alias("offset")) for i, o in enumerate(offsets)]
    nearest = words.select("_from", F.array_min(F.array(*misses))["offset"].alias("_offset"))
    return (
        joined.join(nearest, F.col("_source").eqNullSafe(F.col("_from")))
        .select(
            F.col("_id").alias(id_col),
            F.col("_source").alias(source_col),
            F.col("_size").alias("size"),
            F.col("_source_size").alias("source_size"),
            F.col("_target").alias("target"),
            crossed(F.col("_offset")).alias("copies"),
        )
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """``docs`` with every row as often as the mix takes it.

    Rows equal in id, source and text are drawn one by one; which of them gets which copies is open.
    """
    # Ids can be null or repeated, so a row is known by its id, source and text together.
    own = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text"))
    row, total, n, place, times, copy = columns.unused(docs, "_row", "_total", "_n", "_place", "_copies", "_copy")
    rows = docs.withColumn(row, own)
    drawn = copies(with_sizes(rows, row, text_col, source_col), id_col=row, source_col=source_col, **settings)
    taken = drawn.groupBy(row).agg(F.sum("copies").alias(total), F.count(F.lit(1)).alias(n)).where(F.col(total) > 0)
    # Equal rows share their copies evenly.
    shared = rows.join(taken, row).withColumn(place, F.row_number().over(Window.partitionBy(row).orderBy(row)).cast("long"))
    share = F.expr(f"`{place}` * `{total}` div `{n}` - (`{place}` - 1) * `{total}` div `{n}`")
    shared = shared.withColumn(times, share).where(F.col(times) > 0)
    return shared.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))).select(*docs.columns)
