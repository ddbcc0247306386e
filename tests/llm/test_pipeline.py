"""All stages from raw documents to a mix, on small tables made for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus_rows import ODD_TEXTS, sentence

# Names that the operators use for their own columns.
CLASHING = ["_row", "_digest", "_place", "_gone", "_gone_text", "_copies", "_n", "_total", "_copy", "_quality", "size", "copies", "keep_id"]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [sentence(i, 60 + i % 30).capitalize() + "." for i in range(60)]
    junk = ["$$$ ### %%% *** &&& " * 12] * 4 + ["click " * 60 + str(i) for i in range(16)]
    passage = sentence(900, 14)
    rows = [(i, text, "a" if i % 3 else None) for i, text in enumerate(good)]
    rows += [(100 + i, text, "b") for i, text in enumerate(junk)]
    rows += [(200, good[0], "a"), (201, good[1].replace(" ", "\t"), "b"), (202, f"{good[2]} {passage} {good[3]}", "a")]
    rows += [(None, good[4], "a"), (None, sentence(901, 70), "b"), (7, sentence(902, 70), "b"), (7, good[7], "a")]
    rows += [(300 + i, text, "b") for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.select("*", *[F.lit(name).alias(name) for name in CLASHING]).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in range(60)] + [(100 + i, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_all_columns(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "source", *CLASHING], name
        assert docs.where(" or ".join(f"`{c}` <> '{c}'" for c in CLASHING)).count() == 0, name
        seen.append({(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()})
    scored, single, _, clean, mixed = seen
    assert not {i for i, _ in scored} & set(range(104, 120)) and len({i for i, _ in scored} & set(range(60))) >= 57
    # One row of each text stays, the one with the smallest id; null ids come last.
    ids = {i for i, _ in single}
    assert {200, 201}.isdisjoint(ids) and {0, 1, 7} <= ids
    assert sum(text == sentence(901, 70) for _, text in single) == 1
    assert 202 not in {i for i, _ in clean} and len(clean) >= 50
    assert mixed <= clean


def test_empty_documents_give_an_empty_mix(spark, tables_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
