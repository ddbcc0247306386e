"""Language identification: multinomial naive Bayes over hashed character n-grams.

Lower-cased characters are hashed in runs of one, two and three into a fixed
number of bins. The model is one matrix of log probabilities (language x bin),
which travels to the tasks with the function that uses it; its size depends on
the number of languages and bins only. Scoring looks up only the bins that
occur in a text.

A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from twinmark.llm import text_batches

UNKNOWN = "und"
# Bins that n-grams are hashed into.
BINS = 1 << 16
# Most documents of one language that a model is fitted on.
TRAINING_DOCUMENTS = 5_000
# Text bytes scored at once: each becomes several wide numpy cells.
_SLICE_BYTES = 2_000_000

_LETTER = re.compile(r"[^\W\d_]")
_ORDERS = (1, 2, 3)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[i]`` holds the bins of ``languages[i]``; ``prior`` is log-scaled too."""

    languages: tuple[str, ...]
    log_probability: np.ndarray
    prior: np.ndarray


def _grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Bin of the n-gram that starts at each character, per order, and where each text starts."""
    lowered = [text.lower() + "\n" for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum([0] + [len(t) for t in lowered])[:-1]
    padded = np.append(codes, np.zeros(max(_ORDERS), np.uint64))
    run, found = np.zeros(len(codes), np.uint64), []
    for order in range(1, max(_ORDERS) + 1):
        run = run * np.uint64(0x100000001B3) + padded[order - 1 : order - 1 + len(codes)] + np.uint64(order)
        if order in _ORDERS:
            found.append(((run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64) % BINS)
    return found, starts


def sampled_ids(rows: DataFrame, id_col: str, lang_col: str, per_language: int) -> DataFrame:
    """``(_id, _lang)`` of the ``per_language`` ids of each language with the smallest hash.

    Hashes are spread evenly, so those ids lie below a bound that follows from the
    language's number of ids. Only what lies below twice that bound is ranked: a few
    thousand rows, however common the language.
    """
    ids = rows.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")).distinct()
    sizes = ids.groupBy(F.col("_lang").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    hashed = F.xxhash64("_id")
    low = (hashed / F.lit(2.0**64) + 0.5) * F.col("_n") < 2 * per_language + 100
    by_hash = Window.partitionBy("_lang").orderBy(hashed, "_id")
    few = ids.join(sizes, F.col("_lang") == F.col("_of")).where(low)
    return few.withColumn("_place", F.row_number().over(by_hash)).where(F.col("_place") <= per_language).select("_id", "_lang")


def train(
    docs: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Fit on the rows for which ``usable`` holds and text and language are present.

    Of each language the ``per_language`` rows with the smallest id hash count.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.lit(True) if usable is None else usable))
    rows = rows.select(F.col(id_col).alias("_own"), F.col(lang_col).alias("_said"), F.col(text_col).alias(text_col))
    chosen = sampled_ids(rows, "_own", "_said", per_language)
    sample = rows.join(F.broadcast(chosen), (F.col("_own") == F.col("_id")) & (F.col("_said") == F.col("_lang")))

    def counted(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_batches.slices(batch, text_col, _SLICE_BYTES):
                for lang in pc.unique(part.column("_lang")).to_pylist():
                    own = part.filter(pc.equal(part.column("_lang"), lang))
                    row = totals.setdefault(lang, np.zeros(BINS + 1, np.int64))
                    for bins in _grams(own.column(text_col).to_pylist())[0]:
                        row[:BINS] += np.bincount(bins, minlength=BINS)
                    row[BINS] += own.num_rows
        for lang, row in totals.items():
            bins = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins)), pa.array(bins), pa.array(row[bins])], names=["lang", "bin", "n"])

    counts = sample.select("_lang", text_col).mapInArrow(counted, "lang string, bin long, n long")
    found = counts.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(found.column("lang").to_pylist())))
    table = np.zeros((len(languages), BINS + 1))
    place = {lang: i for i, lang in enumerate(languages)}
    table[[place[x] for x in found.column("lang").to_pylist()], found.column("bin").to_numpy()] = found.column("n").to_numpy()
    smooth = table[:, :BINS] + 0.5
    shares = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, shares, np.log(table[:, BINS] / max(table[:, BINS].sum(), 1)))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Likeliest language of each text and its posterior probability."""
    strings = [text or "" for text in texts.to_pylist()]
    if not strings or not model.languages:
        return [UNKNOWN] * len(strings), np.zeros(len(strings))
    grams, starts = _grams(strings)
    logs = np.empty((len(model.languages), len(strings)))
    for i, row in enumerate(model.log_probability):
        logs[i] = model.prior[i]
        for bins in grams:
            logs[i] += np.add.reduceat(row[bins], starts, dtype=np.float64)
    best = logs.argmax(axis=0)
    score = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
    known = np.array([_LETTER.search(text) is not None for text in strings])
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """``docs`` plus the predicted language of every whole text and its score."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        names, scores = predict(model, texts)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return text_batches.with_columns(
        docs, text_col, [StructField(lang_col, StringType()), StructField(score_col, DoubleType())], compute
    )
