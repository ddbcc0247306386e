"""Find benchmark passages in documents by a prefix-filtered join, in DataFrame operations only.

A benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds every shingle (short word run) of it, so it is enough
to look for one: the shingle that is rarest over all documents. Candidates
found by it must leave room for the window before and after it, and are then
compared word by word.

Words are runs of ASCII letters and digits and of characters beyond ASCII,
with A-Z lower-cased. An item of fewer words than a window is one window; an
item or document that is null or has no words takes no part in any match.
Repeated rows get equal results; items that share an id count as one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinmark.llm import columns

# Words of a window, and of a shingle inside it.
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Most windows broadcast at once; a larger benchmark is searched in blocks of that size.
BLOCK_WINDOWS = 500_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _shingle(all_words: Column, place: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(all_words, place + i) for i in range(length)])


def _shingles(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` (with an array ``_words``) once per run of ``length`` words: its place and hash."""
    return (
        rows.select("*", F.posexplode("_words").alias("_place", "_word"))
        .where(F.col("_place") + length <= F.size("_words"))
        .withColumn("_key", _shingle(F.col("_words"), F.col("_place"), length))
        .drop("_word")
    )


def benchmark_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``(_window, _items)``: each distinct window and the items that hold it."""
    cut = items.select(F.col(id_col).cast("string").alias("_item"), words(F.col(text_col)).alias("_all")).where(F.size("_all") > 0)
    length = F.least(F.lit(window), F.size("_all"))
    starts = F.sequence(F.lit(1), F.size("_all") - length + 1)
    return (
        cut.select("_item", "_all", length.alias("_length"), F.explode(starts).alias("_start"))
        .select("_item", F.slice("_all", F.col("_start"), F.col("_length")).alias("_window"))
        .groupBy("_window")
        .agg(F.collect_set("_item").alias("_items"))
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """``(id, n_words, n_hit, items)``, one row per row of ``docs``.

    ``n_hit`` counts the document's words inside any occurrence of a window;
    ``items`` lists the ids (as strings, sorted) of the items found.
    """
    whole = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_digest"), F.col(text_col).alias("_text"))
    split = whole.select("_id", "_digest", words(F.col("_text")).alias("_words"))
    windows = benchmark_windows(items, window, item_col, item_text_col)
    sizes = windows.groupBy(F.least(F.lit(SHINGLE_WORDS), F.size("_window")).alias("k")).count().collect()

    found = []
    for length, count in sizes:
        blocks = -(-count // BLOCK_WINDOWS)
        own = windows.where(F.least(F.lit(SHINGLE_WORDS), F.size("_window")) == length)
        for block in range(blocks):
            part = own.where(F.pmod(F.hash("_window"), F.lit(blocks)) == block) if blocks > 1 else own
            found.append(_occurrences(split, part, length))
    if not found:
        return whole.select(
            F.col("_id").alias(id_col),
            F.size(words(F.col("_text"))).alias("n_words"),
            F.lit(0).alias("n_hit"),
            F.array().cast("array<string>").alias("items"),
        )
    hits = (
        reduce(DataFrame.unionByName, found)
        .groupBy(F.col("_id").alias("_hit_id"), F.col("_digest").alias("_hit_digest"))
        .agg(F.collect_set("_span").alias("_spans"), F.flatten(F.collect_set("_items")).alias("_items"))
    )
    covered = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["start"], s["end"]))))
    return (
        whole.select("_id", "_digest", F.size(words(F.col("_text"))).alias("_n"))
        .join(hits, F.col("_id").eqNullSafe(F.col("_hit_id")) & (F.col("_digest") == F.col("_hit_digest")), "left")
        .select(
            F.col("_id").alias(id_col),
            F.col("_n").alias("n_words"),
            F.coalesce(F.size(covered), F.lit(0)).alias("n_hit"),
            F.coalesce(F.array_sort(F.array_distinct("_items")), F.array().cast("array<string>")).alias("items"),
        )
    )


def _occurrences(split: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Every place where a window stands in a document: ``(_id, _digest, _span, _items)``."""
    parts = _shingles(windows.select("_window", "_items", F.col("_window").alias("_words")), length).drop("_words")
    wanted = parts.select("_key").distinct()
    rarity = (
        _shingles(split, length).select("_key").join(F.broadcast(wanted), "_key").groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    )
    # Windows with a shingle that no document holds cannot occur: all their shingles must be counted.
    prefix = (
        parts.join(rarity, "_key", "left")
        .groupBy("_window")
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_key", "_place")).alias("_rarest"), F.first("_items").alias("_items"))
        .where(F.col("_rarest.n") > 0)
        .select(F.col("_rarest._key").alias("_rare"), F.col("_rarest._place").alias("_offset"), "_window", "_items")
    )
    start = F.col("_place") - F.col("_offset")
    size = F.size("_window")
    return (
        _shingles(split, length)
        .join(F.broadcast(prefix), (F.col("_key") == F.col("_rare")) & (F.col("_place") >= F.col("_offset")))
        .where((start + size <= F.size("_words")) & (F.slice("_words", start + 1, size) == F.col("_window")))
        .select("_id", "_digest", F.struct(start.alias("start"), (start + size - 1).alias("end")).alias("_span"), "_items")
    )


def without_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` whose text repeats no benchmark window."""
    # Ids can be null or repeated, so a row is known by its id and text together.
    (row,) = columns.unused(docs, "_row")
    rows = docs.withColumn(row, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    found = find_passages(rows, items, row, text_col, **settings)
    dropped = found.where(F.col("n_hit") > 0).select(row)
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
