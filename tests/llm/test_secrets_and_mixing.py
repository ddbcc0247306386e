"""Secret scan against regular expressions; the source mix against its targets."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus_rows import ODD_TEXTS, documents, sentence
from twinmark.llm import mixing, secrets

BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def by_regex(text):
    found = [
        (m.start(), i, m.end(), kind)
        for i, (kind, (pattern, least)) in enumerate(BASE.items())
        for m in re.finditer(pattern, text or "")
        if len(m[1]) >= least
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_spans_match_regular_expressions():
    # All credentials here are made up for the test.
    pieces = ["token", "SECRET", "Api_Key", "apikey", "=", ":", " ", "'", '"', "abc", "AKIA", "ABCDEFGH", "12345678", "é", "\n", ",", "ff00", "x"]
    pick = random.Random(5)
    texts = ODD_TEXTS + ["".join(pick.choices(pieces, k=60)) for _ in range(2000)] + ["f" * 9000 + " token = " + "Z" * 9000]
    scanner = secrets.Scanner(secrets.BASE_RULES)
    found = [[(s["kind"], s["start"], s["end"]) for s in spans] for spans in scanner.spans(pa.array(texts, pa.string()))]
    assert found == [by_regex(text) for text in texts]
    assert sum(map(len, found)) > 100


def test_more_rules_add_spans(spark):
    text = "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1" * 18  # made up
    row = secrets.with_spans(documents(spark, [text])).first()
    assert {s.kind for s in row.secrets} >= {"private_key", "service"}


def test_code_points_of_a_text_are_counted_once(monkeypatch):
    # Made-up hashes in one long text.
    text = "é " + ("0123456789abcdef" * 2 + " ü ") * 3_000
    seen, count = [], np.count_nonzero
    monkeypatch.setattr(secrets.np, "count_nonzero", lambda a: seen.append(len(a)) or count(a))
    spans = secrets.Scanner(secrets.BASE_RULES).spans(pa.array(["x", text, text]))
    assert [len(s) for s in spans] == [0, 3_000, 3_000] and spans[1] == spans[2]
    assert [(s["kind"], s["start"], s["end"]) for s in spans[1]] == by_regex(text)
    assert sum(seen) <= 2 * len(text.encode())


def shared_by_hand(sizes, weights, total, most):
    """Exact targets: share by weight, fix the sources that are above their limit, share the rest."""
    found, rest = {}, set(range(len(sizes)))
    while rest:
        share = (total - sum(found.values())) / sum(weights[i] for i in rest)
        full = {i for i in rest if weights[i] * share > most * sizes[i]}
        found |= {i: Fraction(most * sizes[i]) if i in full else weights[i] * share for i in full or rest}
        rest = rest - full if full else set()
    return [found[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes, weights", [([100, 10, 100], [1, 8, 1]), ([5, 0, 900, 40, 3, 3, 70], [3, 1, 2]), ([0, 0], [1]), ([7], [2])])
def test_targets_reshare_what_a_full_source_leaves(spark, sizes, weights):
    names = [*(f"s{i}" for i in range(len(sizes) - 1)), None]
    totals = spark.createDataFrame(list(zip(names, sizes)), "_of string, _source_size long")
    found = {r._of: r._target for r in mixing.targets(totals, weights, Fraction(3, 2), 2).collect()}
    cycle = [weights[i % len(weights)] for i in range(len(sizes))]
    exact = shared_by_hand(sizes, cycle, Fraction(3, 2) * sum(sizes), 2)
    assert [found[name] for name in names] == pytest.approx([float(x) for x in exact])


def test_many_sources_are_mixed_without_a_broadcast_of_them(spark):
    sized = spark.range(6_000).selectExpr("id doc_id", "concat('site', id div 3) source", "id % 50 + 1 size")
    drawn = mixing.copies(sized)
    assert drawn.count() == 6_000 and drawn.agg({"copies": "max"}).first()[0] <= 2


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_comes_near_its_targets(spark, seed):
    texts = ODD_TEXTS + [sentence(i, 5 + i % 40) for i in range(600)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, if(doc_id % 3 = 1, 'a', 'b')) source")
    rows = mixing.copies(mixing.with_sizes(docs), seed=seed).collect()
    assert sorted(rows) == sorted(mixing.copies(mixing.with_sizes(docs), seed=seed).collect())
    assert len(rows) == len(texts) and max(r.copies for r in rows) <= 2
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.02 * own[0].target
    assert mixing.mixed(docs, seed=seed).count() == sum(r.copies for r in rows)


def test_small_sources_with_one_long_text_come_near_their_targets(spark):
    pick = random.Random(3)
    sizes = [(i, f"s{i % 12}", 3_000 if i < 12 else int(pick.paretovariate(1.2) * 60) % 1_500) for i in range(600)]
    rows = mixing.copies(spark.createDataFrame(sizes, "doc_id long, source string, size long")).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.05 * own[0].target


def test_rows_with_null_and_repeated_ids_are_drawn_one_by_one(spark):
    texts = [sentence(i, 5 + i % 40) for i in range(300)] + ["the same text"] * 30
    docs = documents(spark, texts).selectExpr("if(doc_id % 4 = 0, 7, null) doc_id", "text", "if(doc_id % 3 = 0, 'a', 'b') source")
    drawn = mixing.copies(mixing.with_sizes(docs), weights=(1, 5)).collect()
    taken = mixing.mixed(docs, weights=(1, 5)).collect()
    for source in ("a", "b"):
        target = next(r.target for r in drawn if r.source == source)
        assert abs(sum(len(r.text.split()) for r in taken if r.source == source) - target) <= 0.05 * target


def test_empty_corpus_gives_an_empty_mix(spark):
    assert mixing.mixed(documents(spark, ["a"]).limit(0)).count() == 0
