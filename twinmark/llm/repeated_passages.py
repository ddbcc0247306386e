"""Remove passages that occur more than once in a corpus, found from fixed-block anchors.

A passage is a window of ``window`` consecutive words whose word sequence also
starts at another place, in the same document or another one. Three steps find
them, and only hashes and answer bits travel between tasks:

1. Anchors. Every document is cut into non-overlapping reference blocks of half
   a window. Any window contains a whole block, so a repeated window contains
   one that equals some run of words elsewhere. All blocks are indexed by hash,
   and every run of that length in the corpus is looked up in the index.
2. Extension. Around the blocks found, all windows that contain them are
   compared by 96-bit hashes. Overlapping repeated windows make up the maximal
   exact repeats.
3. Words covered by a repeated window are dropped.

Documents are packed into compressed units of a few megabytes first. A unit asks
about each hash once, so a passage that thousands of documents share causes no
large group, and it gets one bit back per hash.

Words are runs without white space and stay as they are. A null text has no
words. A text shorter than a window keeps all its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from twinmark import session
from twinmark.llm import text_batches

WINDOW_WORDS = 35

# Hashes that one task compares at a time, on average, and fewest such groups.
_GROUP_HASHES, _LEAST_GROUPS = 3_000_000, 32
_BYTES_PER_WORD = 6

_ANSWERS = "unit long, part int, bits binary"


def _packed(batches):
    """Units: compressed ids and texts of about one slice of documents."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        for part in text_batches.slices(batch, "text"):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                writer.write_batch(part)
            size = int(text_batches.utf8(part.column("text"))[1][-1])
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["size", "data"])


def _planes(values: np.ndarray, width: int) -> bytes:
    """The top ``width`` bytes of sorted values, byte by byte: the upper ones compress to nothing."""
    return values.view(np.uint8).reshape(-1, 8)[:, 8 - width :].T.tobytes()


def _values(planes: bytes, width: int) -> np.ndarray:
    cells = np.frombuffer(planes, np.uint8).reshape(width, -1)
    wide = np.zeros((cells.shape[1], 8), np.uint8)
    wide[:, 8 - width :] = cells.T
    return wide.view(np.uint64).ravel()


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


class _Unit:
    """Words of a unit, and the hashes it asks about."""

    def __init__(self, data: bytes, window: int) -> None:
        self.rows = pa.ipc.open_stream(data).read_all().combine_chunks().to_batches()[0]
        self.window, self.block = window, (window + 1) // 2
        self.text, offsets = text_batches.utf8(self.rows.column("text"))
        self.starts, self.ends, self.first = text_batches.words(self.text, offsets)
        self.codes = text_batches.range_hashes(text_batches.byte_codes(self.text), self.starts, self.ends)

    def _places(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``width`` in texts that hold a window, and the first word of their text."""
        begin, count = self.first[:-1], np.diff(self.first)
        runs = np.where(count >= self.window, count - width + 1, 0)
        own = np.repeat(begin, runs)
        return own + np.arange(len(own)) - np.repeat(np.cumsum(runs) - runs, runs), own

    def blocks(self):
        """Distinct hashes of all runs of a block's length, in order; which occur twice, which are blocks; and the blocks."""
        place, own = self._places(self.block)
        # 48 bits are enough to find candidates.
        value = text_batches.range_hashes(self.codes, place, place + self.block) >> np.uint64(16) << np.uint64(16)
        fixed = (place - own) % self.block == 0
        order = np.argsort(value)
        ranked = value[order]
        heads = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]) != 0)
        if not len(heads):
            return ranked, np.zeros(0, bool), np.zeros(0, bool), place, value
        twice = np.diff(np.append(heads, len(ranked))) > 1
        return ranked[heads], twice, np.logical_or.reduceat(fixed[order], heads), place[fixed], value[fixed]

    def windows(self, answers: bytes):
        """Windows around the blocks that were found: first words, both hashes, and their order and groups."""
        value, _, asked, blocks, block_values = self.blocks()
        found = value[asked][_flags(answers, int(asked.sum()))]
        hit = np.zeros(len(self.starts) + self.window, bool)
        hit[blocks] = np.isin(block_values, found)
        place, own = self._places(self.window)
        place = place[hit[own + -(-(place - own) // self.block) * self.block]]
        high = text_batches.range_hashes(self.codes, place, place + self.window)
        low = text_batches.range_hashes(text_batches.mixed(self.codes + np.uint64(1)), place, place + self.window)
        low = low >> np.uint64(32) << np.uint64(32)
        order = np.lexsort((low, high))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        return place, high[order][new], low[order][new], order, np.cumsum(new) - 1

    def kept(self, first_answers: bytes, second_answers: bytes) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text: the words that stay, joined by one space; the number of words; the number dropped."""
        place, high, _, order, group = self.windows(first_answers)
        repeated = _flags(second_answers, len(high)) | (np.bincount(group, minlength=len(high)) > 1)
        begin = place[order][repeated[group]]
        edges = np.bincount(begin, minlength=len(self.starts) + 1) - np.bincount(begin + self.window, minlength=len(self.starts) + 1)
        stays = np.cumsum(edges[: len(self.starts)]) == 0
        sizes = np.where(stays, self.ends - self.starts + 1, 0)
        plain = np.full(int(sizes.sum()), 0x20, np.uint8)
        spaces = np.cumsum(sizes)[stays] - 1
        letters = np.ones(len(plain), bool)
        letters[spaces] = False
        inside = np.zeros(len(self.text) + 1, np.int8)
        inside[self.starts[stays]] += 1
        inside[self.ends[stays]] -= 1
        plain[letters] = self.text[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        bounds = np.append(0, np.cumsum(sizes))[self.first]
        plain = plain.tobytes()
        texts = [plain[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
        dropped = np.append(0, np.cumsum(~stays))[self.first]
        return texts, np.diff(self.first), np.diff(dropped)


def _part_of(values: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of hash values, so that parts in order are values in order."""
    return ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _joined(answers: pa.Table, asked: np.ndarray, parts: int) -> bytes:
    """Answer bits of all parts in order; ``asked`` are the sorted hashes they belong to."""
    counts = np.bincount(_part_of(asked, parts).astype(np.int64), minlength=parts)
    by_part = dict(zip(answers.column("part").to_pylist(), answers.column("bits").to_pylist()))
    return _bits(np.concatenate([_flags(by_part[p], n) for p, n in enumerate(counts) if n] or [np.zeros(0, bool)]))


def _cuts(values: np.ndarray, parts: int):
    cuts = np.searchsorted(_part_of(values, parts), np.arange(parts + 1))
    return [(part, a, b) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_words, n_removed)``, one row per row of ``docs``; ``text`` holds the words that stay."""
    session.checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    units = source.mapInArrow(_packed, "size long, data binary").checkpoint().withColumn("unit", F.monotonically_increasing_id())
    size = units.agg(F.sum("size")).first()[0] or 0
    parts = max(_LEAST_GROUPS, size // _BYTES_PER_WORD // _GROUP_HASHES)

    def ask_blocks(batches):
        for batch in batches:
            for unit, data in zip(batch.column("unit").to_pylist(), batch.column("data").to_pylist()):
                value, twice, fixed, *_ = _Unit(data, window).blocks()
                rows = [(unit, p, _planes(value[a:b], 6), _bits(twice[a:b]), _bits(fixed[a:b])) for p, a, b in _cuts(value, parts)]
                yield pa.RecordBatch.from_pylist([dict(zip(("unit", "part", "probes", "twice", "fixed"), r)) for r in rows], schema=asked_blocks)

    asked_blocks = pa.schema([("unit", pa.int64()), ("part", pa.int32()), ("probes", pa.binary()), ("twice", pa.binary()), ("fixed", pa.binary())])

    def look_up(questions: pa.Table) -> pa.Table:
        probes = [_values(x, 6) for x in questions.column("probes").to_pylist()]
        fixed = [_flags(x, len(v)) for x, v in zip(questions.column("fixed").to_pylist(), probes)]
        index = np.unique(np.concatenate([v[f] for v, f in zip(probes, fixed)]))
        seen = np.zeros(len(index) + 1, np.int64)
        for values, twice in zip(probes, questions.column("twice").to_pylist()):
            at = np.searchsorted(index, values)
            known = index[np.minimum(at, len(index) - 1)] == values if len(index) else np.zeros(len(values), bool)
            seen[at[known]] += 1 + _flags(twice, len(values))[known]
        bits = [_bits(seen[np.searchsorted(index, v[f])] > 1) for v, f in zip(probes, fixed)]
        return pa.table([questions.column("unit"), questions.column("part"), pa.array(bits, pa.binary())], names=["unit", "part", "bits"])

    asked = units.select("unit", "data").mapInArrow(ask_blocks, "unit long, part int, probes binary, twice binary, fixed binary")
    found = asked.groupBy("part").applyInArrow(look_up, _ANSWERS).checkpoint()

    def first_answers(unit: _Unit, answers: pa.Table) -> bytes:
        value, _, fixed, *_ = unit.blocks()
        by_part = dict(zip(answers.column("part").to_pylist(), answers.column("bits").to_pylist()))
        return _bits(np.concatenate([_flags(by_part[p], int(fixed[a:b].sum())) for p, a, b in _cuts(value, parts)] or [np.zeros(0, bool)]))

    def ask_windows(own: pa.Table, answers: pa.Table) -> pa.Table:
        unit = _Unit(own.column("data")[0].as_py(), window)
        _, high, low, _, _ = unit.windows(first_answers(unit, answers))
        rows = [(own.column("unit")[0].as_py(), p, _planes(high[a:b], 8), _planes(low[a:b], 4)) for p, a, b in _cuts(high, parts)]
        return pa.Table.from_pylist([dict(zip(asked_windows.names, r)) for r in rows], schema=asked_windows)

    asked_windows = pa.schema([("unit", pa.int64()), ("part", pa.int32()), ("high", pa.binary()), ("low", pa.binary())])

    def compare(questions: pa.Table) -> pa.Table:
        high = [_values(x, 8) for x in questions.column("high").to_pylist()]
        low = np.concatenate([_values(x, 4) for x in questions.column("low").to_pylist()])
        sizes, high = [len(v) for v in high], np.concatenate(high)
        order = np.lexsort((low, high))
        same = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
        repeated = np.zeros(len(order), bool)
        repeated[order] = np.append(same, False) | np.insert(same, 0, False)
        bits = [_bits(x) for x in np.split(repeated, np.cumsum(sizes)[:-1])]
        return pa.table([questions.column("unit"), questions.column("part"), pa.array(bits, pa.binary())], names=["unit", "part", "bits"])

    anchored = units.select("unit", "data").groupBy("unit").cogroup(found.groupBy("unit"))
    windows = anchored.applyInArrow(ask_windows, "unit long, part int, high binary, low binary")
    repeats = windows.groupBy("part").applyInArrow(compare, _ANSWERS)
    both = found.withColumn("step", F.lit(1)).unionByName(repeats.withColumn("step", F.lit(2)))

    def drop(own: pa.Table, answers: pa.Table) -> pa.Table:
        unit = _Unit(own.column("data")[0].as_py(), window)
        step = answers.column("step").to_numpy()
        first = first_answers(unit, answers.filter(pa.array(step == 1)))
        second = _joined(answers.filter(pa.array(step == 2)), unit.windows(first)[1], parts)
        texts, n_words, n_removed = unit.kept(first, second)
        return pa.table([unit.rows.column("id"), pa.array(texts, pa.string()), pa.array(n_words), pa.array(n_removed)], names=result.names)

    result = StructType(
        [StructField(id_col, source.schema["id"].dataType), StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    )
    return units.select("unit", "data").groupBy("unit").cogroup(both.groupBy("unit")).applyInArrow(drop, result)
