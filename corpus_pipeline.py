"""From raw documents to a training mix, one written table per stage.

Good documents pass, one copy of each text and of each group of near-duplicates
stays, documents that repeat benchmark passages go, and the sources are mixed
to their target weights. Every stage reads what the one before it wrote, so a
lost executor costs at most the current stage.

A null text counts as empty. Rows with null or repeated ids are told apart by
their text; of rows equal in id and text one stays, and the mix can take it up to
twice. Further columns pass through, whatever they are called. Empty tables give an
empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinmark import session
from twinmark.llm import columns, decontaminate, exact_dedup, mixing, quality, simhash


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    (score,) = columns.unused(docs, "_quality")
    return quality.with_score(docs, model, score_col=score).where(F.col(score) >= quality.KEEP_SCORE).drop(score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    folder = session.new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
