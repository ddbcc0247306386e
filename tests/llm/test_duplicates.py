"""Exact and near-duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus_rows import ODD_TEXTS, documents, sentence
from twinmark.llm import decontaminate, exact_dedup, repeated_passages, simhash

SPACES = r"[\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def same_texts(texts):
    return [re.sub(SPACES, " ", text or "") for text in texts]


def test_exact_duplicates_match_a_dictionary(spark):
    texts = ODD_TEXTS + ["popular text"] * 40 + [sentence(i % 9, 30) for i in range(20)]
    groups = defaultdict(list)
    for i, text in enumerate(same_texts(texts)):
        groups[text].append(i)
    expected = {
        (i, ids[0], len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_dedup.duplicate_groups(documents(spark, texts)).collect()} == expected


def test_repeated_rows_leave_one_row(spark):
    docs = documents(spark, ["a b", "a  b", None, ""])
    kept = exact_dedup.without_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert kept.columns == docs.columns


def brute_fingerprint(text):
    words = [w for w in re.split(SPACES, (text or "").translate(LOWER)) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2) if words else 0)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shingles", [1, 7, 1_000_000])
def test_texts_that_vote_in_pieces_keep_their_fingerprints(monkeypatch, shingles):
    monkeypatch.setattr(simhash, "_SHINGLES", shingles)
    texts = ODD_TEXTS + [sentence(i, 1 + 9 * i) for i in range(12)] + [None, ""]
    expected = [brute_fingerprint(text) for text in texts]
    assert simhash.fingerprints(pa.array(texts, pa.string())).tolist() == expected


def test_near_duplicate_groups_match_all_pairs(spark):
    base = [sentence(i, 120).split() for i in range(6)]
    texts = list(ODD_TEXTS)
    for words in base:
        texts += [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(0, 120, 12)]
    codes = [brute_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (codes[i] ^ codes[j]).bit_count() <= 3) for i in range(len(texts))]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.code % 2**64, r.component_id) for r in found} == {i: (codes[i], group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(texts)


def test_one_row_of_each_near_group_stays_with_null_and_repeated_ids(spark):
    def near(seed):
        words = sentence(seed, 120).split()
        texts = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(120)]
        code = brute_fingerprint(texts[0])
        return texts[0], next(t for t in texts[1:] if (brute_fingerprint(t) ^ code).bit_count() <= 3)

    (a, a2), (b, b2), (c, c2), (d, d2), (e, e2) = map(near, range(5))
    alone = [sentence(i, 60) for i in range(20, 24)]
    rows = [(5, a), (9, a2), (2, b), (5, b2), (None, c), (7, c2), (None, d), (None, d2), (3, e), (3, e2), (3, e)]
    rows += [(None, alone[0]), (None, alone[1]), (9, alone[2]), (4, alone[3]), (4, alone[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    certain = {(5, a), (2, b), (7, c2), (None, alone[0]), (None, alone[1]), (9, alone[2]), (4, alone[3])}
    assert len(found) == len(certain) + 2 and certain <= set(found)
    assert len({(None, d), (None, d2)} & set(found)) == len({(3, e), (3, e2)} & set(found)) == 1


@pytest.mark.parametrize("count", [1, 50, 3000])
def test_gray_index_finds_every_near_code(count):
    pick = np.random.default_rng(count)
    codes = np.unique(pick.integers(0, 2**10, count, dtype=np.uint64) << np.uint64(5))
    left, right = simhash.chains(np.zeros(len(codes), np.int64), codes, 2)
    parent = {int(c): int(c) for c in codes}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a, b in zip(left.tolist(), right.tolist()):
        assert root(a) != root(b)
        parent[root(a)] = root(b)
    for i, c in enumerate(codes):
        for other in codes[i + 1 :][np.bitwise_count(codes[i + 1 :] ^ c) <= 2]:
            assert root(int(c)) == root(int(other))


@pytest.mark.parametrize("window", [4, 5, 35])
def test_repeated_passages_match_window_counts(spark, window):
    shared = sentence(1, 60)
    texts = ODD_TEXTS + [f"{sentence(i, 20)} {shared}\n{sentence(i + 50, 45)}" for i in range(5)]
    texts += [sentence(99, 40) + " " + sentence(99, 40), sentence(7, 20), "again " * 80, shared]
    words = [[w for w in re.split(SPACES, text or "") if w] for text in texts]
    count = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    expected = {}
    for doc, own in enumerate(words):
        gone = {j for i in range(len(own) - window + 1) if count[tuple(own[i : i + window])] > 1 for j in range(i, i + window)}
        expected[doc] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    found = repeated_passages.without_repeats(documents(spark, texts), window).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected


def test_benchmark_passages_match_window_search(spark):
    items = [sentence(500, 25), sentence(501, 12), sentence(500, 11), "Only Four Words here", "one", None, "", "..."]
    texts = ODD_TEXTS + [
        sentence(1, 30) + " " + sentence(500, 25).upper() + " " + sentence(2, 5),
        "only, four; words: HERE",
        " ".join(sentence(501, 12).split()[:9]),
        sentence(501, 12) + "! " + sentence(501, 12),
    ]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda text: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) if w]
    windows = defaultdict(set)
    for item, text in enumerate(items):
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    expected = {}
    for doc, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        expected[doc] = (len(words), len(hit), sorted(found))
    result = decontaminate.find_passages(documents(spark, texts), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in result} == expected
    assert any(names for _, _, names in expected.values())


def test_only_texts_with_benchmark_passages_go_with_null_and_repeated_ids(spark):
    passage = sentence(500, 25)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = [(None, sentence(1, 30)), (None, None), (5, sentence(2, 30)), (6, sentence(3, 30)), (6, sentence(3, 30))]
    docs = spark.createDataFrame(clean + [(None, f"so {passage}"), (5, f"{passage} end"), (8, passage)], "doc_id long, text string")
    kept = decontaminate.without_passages(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, clean))
