"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus_rows import ODD_TEXTS, documents
from twinmark.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    used = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in used if one_edit(w, o)] for w in used}
    best = {w: min(near[w], key=lambda o: (-used[o], o), default=None) for w in used}
    form = {w: b if b and used[b] >= 10 * used[w] else None for w, b in best.items()}
    rows = set()
    for word, n in used.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, n, form[word], root, len(near[word]), used.get(form[word])))
    return rows


def varied(seed, word, edits):
    pick = random.Random(seed)
    for _ in range(edits):
        i = pick.randrange(len(word))
        word = word[:i] + pick.choice(["", "é", "x", "ab"]) + word[i + 1 :]
    return word


def test_variants_match_all_pairs(spark, monkeypatch):
    words = ["committee", "occurred", "straßenbahn", "abcdefg", "gfedcba", "aaaaaaaaaa", "recieve"]
    texts = [f"{varied(i, words[i % 7], i % 3)}, {words[i % 7]}! " * (1 + 40 * (i % 11 == 0)) for i in range(400)]
    # A chain of forms: every word ten times as frequent as the one before it.
    texts += ["chainword " * 400, "chainwort " * 40, "chainwart " * 4, "ÀÉÎÕÜßÿ " * 3, "q" * 6_000 + " " + "q" * 6_000 + " " + "q" * 6_001 + " " + "q" * 6_001]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in ODD_TEXTS + texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = documents(spark, ODD_TEXTS + texts).withColumnsRenamed({"source": "word", "score": "n"})
    # Small blocks, so that one group of words has several.
    monkeypatch.setattr(spelling, "_BLOCK_WORDS", 3)
    found = {tuple(row) for row in spelling.variants(spelling.word_counts(docs)).collect()}
    assert found == expected(counts)
    assert any(form == "chainwort" and root == "chainword" for _, _, form, root, _, _ in found)


def test_empty_corpus(spark):
    assert spelling.variants(spelling.word_counts(documents(spark, ["a"]).limit(0))).count() == 0
