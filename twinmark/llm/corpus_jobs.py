"""Corpus jobs: each takes ``(spark, tables_dir)`` and returns one row per document or page.

They read the whole table, apply one operator with its production parameters
and shape its output. Rows whose id hashes (CRC-32 of the id as text) to a
multiple of five are held out of all training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    language_id,
    mixing,
    quality,
    repeated_passages,
    secrets,
    simhash,
    token_counts,
    url_filter,
)

# Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 512


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return quality.with_score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    groups = exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs, ~held_out(F.col("doc_id")))
    return language_id.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    drawn = mixing.copies(mixing.with_sizes(_table(spark, tables_dir, "documents")))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items."""
    found = decontaminate.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, and all spans as text."""
    found = secrets.with_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [rule.name for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a long passage, and a digest of the words that stay."""
    kept = repeated_passages.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page may be used, judged by its address."""
    return url_filter.judge(_table(spark, tables_dir, "pages"), url_filter.train(spark))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = html_text.with_main_text(pages, html_text.train())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counted = token_counts.with_token_count(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )
