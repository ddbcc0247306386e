"""Document quality from a conditional random field over lines.

Every line gets measurable features (share of capitals, digits and symbols,
repeated words, length, ...), and also sees those of the lines before and
after it. The chain labels lines good or bad; the document's score is the mean
probability of "good" over its lines, weighted by line length.

Empty lines are no items of the chain. A text without any other line (null,
empty, white space only) gets the score of an empty line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from twinmark.llm import crf, text_batches

# Most labelled documents that a model is fitted on.
TRAINING_DOCUMENTS = 6_000
# A document is kept from this score on.
KEEP_SCORE = 0.3

_SYMBOLS = b"#$%&*|<>{}[]=~^_\\@+!/"
# Feature values are compared with these levels; each comparison is one binary feature.
_LEVELS = {
    "capitals": (0.02, 0.1, 0.3, 0.6, 0.9),
    "digits": (0.01, 0.05, 0.2, 0.5),
    "symbols": (0.01, 0.03, 0.08, 0.15, 0.3),
    "end_marks": (0.001, 0.02, 0.05, 0.1),
    "repeated_words": (0.01, 0.1, 0.3, 0.6),
    "repeated_line": (0.5,),
    "word_length": (2.0, 4.0, 6.0, 8.0, 12.0),
    "words": (1.5, 3.5, 8.5, 20.5, 60.5),
}


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[list(characters)] = 1
    return table


_CLASSES = {
    "letters": _class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))),
    "capitals": _class(bytes(range(65, 91))),
    "digits": _class(b"0123456789"),
    "symbols": _class(_SYMBOLS),
    "end_marks": _class(b".,;:?"),
}


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(measures, bytes, lines)``: one row per non-blank line, its length, and lines per text."""
    data, offsets = text_batches.utf8(texts)
    starts, ends, _ = text_batches.words(data, offsets)
    if not len(starts):
        return np.zeros((0, len(_LEVELS))), np.zeros(0), np.zeros(len(offsets) - 1, np.int64)
    # A line is a run of words between line feeds of one text.
    breaks = np.union1d(np.flatnonzero(data == 10), offsets[:-1])
    line_of_word = np.searchsorted(breaks, starts, "right")
    heads = np.flatnonzero(np.diff(line_of_word, prepend=-1))
    tails = np.append(heads[1:], len(starts)) - 1
    begin, end = starts[heads], ends[tails]
    size = (end - begin).astype(float)
    bounds = np.stack([begin, end], 1).ravel()
    bounds = bounds[:-1] if bounds[-1] == len(data) else bounds

    def count(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[data], bounds)[::2].astype(float)

    codes = text_batches.byte_codes(data)
    word_hash = text_batches.range_hashes(codes, starts, ends)
    again = np.zeros(len(starts))
    again[1:] = word_hash[1:] == word_hash[:-1]
    again[heads] = 0
    line_hash = text_batches.range_hashes(codes, begin, end)
    text_of_line = np.searchsorted(offsets, begin, "right") - 1
    same = (line_hash[1:] == line_hash[:-1]) & (text_of_line[1:] == text_of_line[:-1])
    n_words = (tails - heads + 1).astype(float)
    counts = {name: count(table) for name, table in _CLASSES.items()}
    measures = {
        "capitals": counts["capitals"] / np.maximum(counts["letters"], 1),
        "digits": counts["digits"] / size,
        "symbols": counts["symbols"] / size,
        "end_marks": counts["end_marks"] / size,
        "repeated_words": np.add.reduceat(again, heads) / n_words,
        "repeated_line": (np.append(same, False) | np.insert(same, 0, False)).astype(float),
        "word_length": size / n_words,
        "words": n_words,
    }
    lines = np.bincount(text_of_line, minlength=len(offsets) - 1)
    return np.stack([measures[name] for name in _LEVELS], 1), size, lines


def line_features(measures: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Binary features of each line, of its neighbours in the same text, and a constant."""
    own = np.concatenate([measures[:, [i]] > levels for i, levels in enumerate(_LEVELS.values())], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = np.cumsum(lines)[lines > 0]
    before[edges - lines[lines > 0]] = False
    after[edges - 1] = False
    return np.concatenate([own, before, after, np.ones((len(own), 1), bool)], 1).astype(np.float32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = TRAINING_DOCUMENTS,
) -> crf.ChainModel:
    """Fit the chain on labelled documents (``labels``: id and ``quality`` 0 or 1).

    The lines of a document take its label. Of the labelled ids for which
    ``usable`` holds, the ``max_documents`` with the smallest hash are used.
    Rows with a null id or label are left out; an id with several labels takes
    the smallest.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull() & (F.lit(True) if usable is None else usable))
        .groupBy(id_col)
        .agg(F.min("quality").cast("int").alias("_quality"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(max_documents)
    )
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("_quality", text_col)

    def measured(batches):
        for batch in batches:
            for part in text_batches.slices(batch, text_col):
                measures, _, lines = line_measures(part.column(text_col))
                cuts = np.cumsum(lines)[:-1]
                cells = [m.astype(np.float32).tobytes() for m in np.split(measures, cuts)]
                yield pa.RecordBatch.from_arrays([part.column("_quality"), pa.array(cells, pa.binary())], names=["label", "cells"])

    found = rows.mapInArrow(measured, "label int, cells binary").toArrow()
    blocks = [np.frombuffer(x, np.float32).reshape(-1, len(_LEVELS)) for x in found.column("cells").to_pylist()]
    lengths = np.array([len(b) for b in blocks], np.int64)
    if not lengths.sum():
        return crf.ChainModel(np.zeros((3 * sum(map(len, _LEVELS.values())) + 1, 2)), np.zeros((2, 2)))
    states = np.repeat(np.array(found.column("label").to_pylist(), np.int64), lengths)
    return crf.train(line_features(np.concatenate(blocks), lengths), states, lengths, n_states=2)


def text_scores(model: crf.ChainModel, texts: pa.Array) -> np.ndarray:
    """Length-weighted mean probability of good lines, one value per text."""
    measures, size, lines = line_measures(texts)
    good = crf.marginals(model, line_features(measures, lines), lines)[:, 1] if len(measures) else np.zeros(0)
    owner = np.repeat(np.arange(len(lines)), lines)
    total = np.bincount(owner, size, len(lines))
    blank = np.zeros((1, len(_LEVELS)))
    empty = crf.marginals(model, line_features(blank, np.array([1])), np.array([1]))[0, 1]
    return np.clip(np.where(total > 0, np.bincount(owner, size * good, len(lines)) / np.maximum(total, 1), empty), 0, 1)


def with_score(docs: DataFrame, model: crf.ChainModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` plus the quality score (0 to 1) of every whole text."""
    return text_batches.with_columns(
        docs, text_col, [StructField(score_col, DoubleType())], lambda texts: [pa.array(text_scores(model, texts))]
    )
