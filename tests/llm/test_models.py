"""Trained operators on held-out rows and odd rows."""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus_rows import ODD_TEXTS, documents
from twinmark.llm import corpus_jobs, crf, html_text, labelled_pages, language_id, quality, url_filter


def test_chain_matches_enumeration():
    pick = np.random.default_rng(3)
    model = crf.ChainModel(pick.normal(size=(4, 2)), pick.normal(size=(2, 2)))
    features, lengths = pick.normal(size=(9, 4)), np.array([4, 0, 1, 4])
    start = 0
    for n in lengths:
        if n:
            scores = features[start : start + n] @ model.weights
            paths = [[p >> i & 1 for i in range(n)] for p in range(2**n)]
            total = np.array([sum(scores[i, s] for i, s in enumerate(p)) + sum(model.moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
            share = np.exp(total) / np.exp(total).sum()
            expected = share @ np.array(paths)
            assert np.allclose(crf.marginals(model, features, lengths)[start : start + n, 1], expected)
            assert crf.best_path(model, features, lengths)[start : start + n].tolist() == paths[int(total.argmax())]
        start += n


def test_quality_on_held_out_documents(spark, medium_dir):
    scored = corpus_jobs.document_quality(spark, medium_dir).where("held_out")
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_on_held_out_documents(spark, medium_dir):
    found = corpus_jobs.document_language(spark, medium_dir).where("held_out")
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_sample_of_a_language_is_its_smallest_hashes(spark):
    rows = spark.range(30_000).selectExpr("id", "if(id % 100 = 0, 'rare', if(id % 100 = 1, null, 'common')) lang")
    found = {(r._id, r._lang) for r in language_id.sampled_ids(rows.where("lang is not null"), "id", "lang", 400).collect()}
    hashed = rows.where("lang is not null").selectExpr("xxhash64(id) h", "id", "lang").collect()
    for lang, size in (("common", 400), ("rare", 300)):
        expected = sorted((r.h, r.id) for r in hashed if r.lang == lang)[:400]
        assert {i for i, name in found if name == lang} == {i for _, i in expected} and len(expected) == size


def test_odd_texts_get_defined_scores(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None)], "doc_id long, quality int")
    rows = quality.with_score(docs, quality.train(docs, labels)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    nothing = quality.train(docs.limit(0), labels)
    assert quality.text_scores(nothing, pa.array([None, "a b"], pa.string())).tolist() == [0.5, 0.5]
    model = language_id.train(docs.withColumn("lang", F.when(F.col("doc_id") > 2, "xx")))
    names = {r.doc_id: r.lang_pred for r in language_id.with_language(docs, model).collect()}
    assert [names[i] for i in range(5)] == ["und", "und", "und", "xx", "xx"]


@pytest.mark.parametrize("left_out", range(0, len(labelled_pages.PAGES), 3))
def test_page_left_out_of_training_is_read_well(left_out):
    pages = labelled_pages.PAGES
    model = html_text.train(pages[:left_out] + pages[left_out + 1 :])
    blocks = html_text._Page(pages[left_out]).blocks
    chosen = html_text.main_texts(model, [pages[left_out]])[0].split("\n")
    wrong = sum((text in chosen) != (state == 1) for text, _, _, state in blocks)
    assert wrong <= len(blocks) // 5


@pytest.mark.parametrize("layout", labelled_pages.LAYOUTS)
def test_layout_left_out_of_training_is_read_well(layout):
    model = html_text.train(labelled_pages.all_pages(without=layout))
    pages = labelled_pages.varied(layout, 40, seed=2)
    right = total = 0
    for page, text in zip(pages, html_text.main_texts(model, list(pages))):
        chosen = text.split("\n")
        blocks = html_text._Page(page).blocks
        right += sum((text in chosen) == (state == 1) for text, _, _, state in blocks)
        total += len(blocks)
    assert right >= 0.95 * total


ORDINARY = {
    "main without article": ("<header>My Site</header><main>", "<h1>Title here</h1><p>First part of the text.</p><p>A second part follows it.</p>", "</main><footer>Contact us</footer>"),
    "list in main": ("<nav><a href=/>Home</a></nav><main>", "<h1>Six things</h1><ul>" + "<li>One thing</li>" * 6 + "</ul><p>That was the list of all things.</p>", "</main>"),
    "table cell": ("<table><tr><td><a href=/a>Home</a></td><td>", "<h1>Old page</h1><p>The text stands in a cell, as it did long ago.</p><p>More of it.</p>", "</td></tr></table>"),
}


@pytest.mark.parametrize("page", ORDINARY.values(), ids=ORDINARY)
def test_ordinary_pages_come_out_complete(page):
    blocks = [text for text, *_ in html_text._Page(page[1]).blocks]
    assert html_text.main_texts(html_text.train(), ["".join(page)]) == ["\n".join(blocks)]


def _steps(call):
    """Function calls and lines that ``call`` runs, a measure of its work that does not depend on the machine."""
    count = 0

    def trace(frame, event, arg):
        nonlocal count
        count += 1
        return trace

    sys.settrace(trace)
    try:
        call()
    finally:
        sys.settrace(None)
    return count


def test_unclosed_tags_take_time_in_proportion():
    few, many = (_steps(lambda n=n: html_text._Page("<div><p>x" * n)) for n in (500, 1000))
    assert many < 2.2 * few


def test_page_text_keeps_blocks_in_order():
    page = """<title>no</title><nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><script>if (a < b) "</p>"</script>
    <p>First   <b>bold</b>\n text, long enough to be read.<p>Caf&eacute; &#8212; second.</article><footer>&copy; us</footer>"""
    model = html_text.train()
    assert html_text.main_texts(model, [page, None, ""]) == ["A & B\nFirst bold text, long enough to be read.\nCafé — second.", "", ""]


@pytest.mark.parametrize("start", ["<p>", "<article><p>", "<span></span><p>", "", "<img src=x>"])
def test_head_without_end_tag_hides_no_text(start):
    head = "<!doctype html><html><head>\n<meta charset=utf-8><title>T</title><noscript><p>no</p></noscript><style>p {}</style>\n"
    blocks = html_text._Page(f"{head}{start}First text.<p>Second text.").blocks
    assert [text for text, *_ in blocks] == ["First text.", "Second text."]


def test_urls_follow_the_longest_rule_or_the_model(spark):
    urls = [
        "http://a.com/x", "https://EXAMPLE.com/en/1?q=/", "http://www.example.com/en/", "http://m.b.net/es/9", "http://com", "ftp://xcom/",
        "http://spam-farm.org/buy", "https://quiet-garden.org/en/5", None, "no address", "http://b.org?x://c.com/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, url_filter.train(spark)).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("a.com", "/x", "com/", "allow"),
        ("example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("m.b.net", "/es/9", "net/es/", "block"),
        ("com", "", None, "allow"),
        ("xcom", "/", None, "allow"),
        ("spam-farm.org", "/buy", None, "block"),
        ("quiet-garden.org", "/en/5", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.org", "", None, "allow"),
    ]
