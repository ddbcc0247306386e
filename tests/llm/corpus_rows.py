"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n\t ", "one", "One two", "É è\u00a0x 你好 世界", "a" * 5000, "x  y\nz", "x y z", "x y z "]


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeiorstn") for _ in range(pick.randint(2, 7))) for _ in range(words))


def documents(spark, texts, **extra):
    """``doc_id``, ``text`` and columns whose names operators also use for their results."""
    rows = [(i, text, "src", "old", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, size long").repartition(3)
