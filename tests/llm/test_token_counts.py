"""Token counts against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus_rows import ODD_TEXTS, documents, sentence
from twinmark.llm import token_counts


def test_counts_equal_the_encoding(spark):
    pick = random.Random(8)
    pieces = [" ", "  ", "\n", "\t", " ", " ", "　", "\x85", "\x1c", "a", "é", "漢字", "д", "🙂", "'s", "12", "...", "<|endoftext|>"]
    texts = ODD_TEXTS + [sentence(i, 300) for i in range(20)] + ["".join(pick.choices(pieces, k=40)) for _ in range(3_000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    docs = documents(spark, texts).withColumnRenamed("size", "n_tokens")
    rows = token_counts.with_token_count(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_remembered_counts_are_dropped_without_loss(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED", 50)
    token_counts._counter.cache_clear()
    import pyarrow as pa

    count = token_counts._counter(token_counts.read_tokenizer())
    texts = [sentence(i, 40) for i in range(30)]
    assert [int(count(pa.array([text]))[0]) for text in texts] == count(pa.array(texts)).tolist()


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_corpus(spark):
    assert token_counts.with_token_count(documents(spark, ["a"]).limit(0)).count() == 0
