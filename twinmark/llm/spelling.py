"""Group spelling variants: words one letter away from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such words differ by at most one in length, and the squared distance of
their letter counts is 1 (lengths differ) or 2 (same length). Words are dealt
into blocks by length and by how many of their letters fall into each of six
fixed groups of letters. An edit changes these counts by at most one, so only
blocks next to each other are compared: one matrix product of their letter
counts gives all squared distances, and the few pairs in range are checked
letter by letter.

A word's form is its most frequent near word, if that is at least ten times as
frequent; its root is found by following forms to the last.

Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z is
lower-cased. A null text has no words. An empty table gives no rows. Columns
other than the text are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinmark import session

MIN_LETTERS = 7
MIN_COUNT = 2
# How many times as frequent as the word its form must be.
FORM_RATIO = 10

# Letters by how common they are, dealt in turn to the groups that blocks are made of.
_COMMON = "etaoinshrdlcumwfgypbvkjxqz"
_GROUPS = 6
_LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
_COLUMN = np.zeros(0x100, np.int64)
_COLUMN[[ord(c) for c in _LETTERS]] = np.arange(len(_LETTERS))

# Words and letters of one block at most; a group of words with more gets several blocks.
_BLOCK_WORDS = 2_048
_BLOCK_LETTERS = 2_000_000


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: every distinct word of the texts and how often it occurs."""
    words = F.split(F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase), "[^a-zÀ-ÿ]+")
    return docs.select(F.explode(words).alias("word")).where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _cells(words: list[str]) -> np.ndarray:
    """Letters of each group in every word; their sum is the length."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    of_letter = np.arange(0x100) % _GROUPS
    of_letter[[ord(c) for c in _COMMON]] = np.arange(len(_COMMON)) % _GROUPS
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * _GROUPS + of_letter[codes], minlength=len(words) * _GROUPS).reshape(-1, _GROUPS)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack words that come sorted by cell into blocks of one cell each."""
    cell, words, counts, letters = None, [], [], 0

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"cell": [cell], "words": ["".join(words)], "counts": [counts]})

    for batch in batches:
        for word, n, own in zip(*[column.to_pylist() for column in batch.columns]):
            if words and (own != cell or len(words) >= _BLOCK_WORDS or letters + len(word) > _BLOCK_LETTERS):
                yield block()
                words, counts, letters = [], [], 0
            cell = own
            words.append(word)
            counts.append(n)
            letters += len(word)
    if words:
        yield block()


def _with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cells = [",".join(map(str, row)) for row in _cells(batch.column("word").to_pylist()).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(cells)], names=["word", "n", "cell"])


def _next_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block once for every cell it is compared with: its own, longer ones and half of those of its length."""
    for batch in batches:
        for row in batch.to_pylist():
            own = list(map(int, row["cell"].split(",")))
            others = [own]
            for more in range(_GROUPS):
                longer = [n + (i == more) for i, n in enumerate(own)]
                others += [longer] + [[n - (i == less) for i, n in enumerate(longer)] for less in range(more) if own[less]]
            names = [",".join(map(str, other)) for other in others]
            many = len(names)
            yield pa.RecordBatch.from_pydict(
                {"other": names, "a": [row["block"]] * many, "a_cell": [row["cell"]] * many, "a_words": [row["words"]] * many, "a_counts": [row["counts"]] * many}
            )


class _Block:
    """Letters of equally long words as a matrix, and their counts per letter."""

    def __init__(self, words: str, counts: list[int]) -> None:
        self.counts = counts
        self.length = len(words) // len(counts)
        self.words = [words[i : i + self.length] for i in range(0, len(words), self.length)]
        self.codes = np.frombuffer(words.encode("latin-1"), np.uint8).reshape(-1, self.length)
        places = np.arange(len(counts))[:, None] * len(_LETTERS) + _COLUMN[self.codes]
        # Single precision is exact up to 2**24, the squared length of the longest word it serves.
        exact = np.float32 if self.length <= 2**12 else np.float64
        letters = np.bincount(places.ravel(), minlength=len(counts) * len(_LETTERS))
        self.letters = letters.reshape(len(counts), -1).astype(exact)
        self.norms = (self.letters**2).sum(axis=1)


def near_pairs(a: _Block, b: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose words are one edit apart; words of ``b`` are as long or one letter longer."""
    distances = a.norms[:, None] - 2 * (a.letters @ b.letters.T) + b.norms[None, :]
    if a.length == b.length:
        left, right = np.nonzero(distances == 2)
        one = (a.codes[left] != b.codes[right]).sum(axis=1) == 1
        return left[one], right[one]
    left, right = np.nonzero(distances == 1)
    short, long = a.codes[left], b.codes[right]
    head = np.cumprod(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    one = head + tail >= a.length
    return left[one], right[one]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair of the two blocks in a row."""
    key, a = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if key != row["a"]:
                key, a = row["a"], _Block(row["a_words"], row["a_counts"])
            same = row["a"] == row["block"]
            b = a if same else _Block(row["words"], row["counts"])
            left, right = near_pairs(a, b)
            pairs = [(a, left, b, right)] if same else [(a, left, b, right), (b, right, a, left)]
            for one, i, other, j in pairs:
                if len(i):
                    found = [one.words, i], [other.words, j], [other.counts, j]
                    yield pa.RecordBatch.from_pydict(
                        dict(zip(("word", "near", "near_n"), ([values[k] for k in places.tolist()] for values, places in found)))
                    )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every ordered pair of near words of ``words``, distinct ``(word, n)`` rows."""
    session.checkpoint_root(words.sparkSession)
    sorted_words = words.mapInArrow(_with_cell, "word string, n long, cell string").repartitionByRange("cell", "word").sortWithinPartitions("cell", "word")
    # Blocks need lasting ids, since every pair of blocks is compared once.
    blocks = (
        sorted_words.mapInArrow(_blocks, "cell string, words string, counts array<long>")
        .withColumn("block", F.monotonically_increasing_id())
        .checkpoint()
    )
    others = blocks.mapInArrow(_next_cells, "other string, a long, a_cell string, a_words string, a_counts array<long>")
    pairs = others.join(blocks, F.col("other") == F.col("cell")).where((F.col("a_cell") != F.col("cell")) | (F.col("a") <= F.col("block")))
    return pairs.select("a", "a_words", "a_counts", "block", "words", "counts").mapInArrow(
        _compared, "word string, near string, near_n long"
    )


def variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """``(word, n, form, root, n_near, form_n)`` for the words of ``words`` that are long and frequent enough.

    ``words`` has distinct ``(word, n)`` rows, as :func:`word_counts` gives them. Of
    equally frequent near words the first in code-point order is the form.
    """
    session.checkpoint_root(words.sparkSession)
    used = words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n").checkpoint()
    best = (
        near_words(used)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    )
    found = used.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "_best.near", (-F.col("_best.less")).alias("near_n"))
    is_form = F.col("near_n") >= form_ratio * F.col("n")
    found = found.select(
        "word", "n", F.when(is_form, F.col("near")).alias("form"), "n_near", F.when(is_form, F.col("near_n")).alias("form_n")
    ).checkpoint()
    forms = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Counts grow tenfold with every step, so a few rounds, each twice as far as the last, reach every root.
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        jumped = forms.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        forms = jumped.select("word", "root")
        if jumped.where("_moved").isEmpty():
            break
    return found.join(forms, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
