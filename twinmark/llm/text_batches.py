"""Arrow batches of text inside tasks: bounded slices, byte buffers, words and hashes.

The operators that run numpy inside ``mapInArrow`` share these helpers. Text
columns are looked at as one UTF-8 buffer with row offsets, so that counting,
hashing and scanning are array operations over the whole slice. A null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Text bytes handled at once; a single longer text makes a slice of its own.
SLICE_BYTES = 4_000_000

# The six characters that separate words: space and \t \n \v \f \r.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; row ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    if len(filled) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text_col: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, cut so that a slice holds about ``max_bytes`` of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def with_columns(
    docs: DataFrame,
    text_col: str,
    fields: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` plus ``fields``, which ``compute`` derives from slices of the text column.

    An existing column of the same name is replaced, as ``withColumn`` does.
    """
    new = {f.name.lower() for f in fields}
    kept = [f.name for f in docs.schema if f.name.lower() not in new]
    schema = StructType([f for f in docs.schema if f.name in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, slice_bytes):
                columns = [part.column(name) for name in kept] + compute(part.column(text_col))
                yield pa.RecordBatch.from_arrays(columns, names=kept + [f.name for f in fields])

    return docs.mapInArrow(run, schema)


# Powers of the hash multiplier and of its inverse, grown on demand.
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers ``0 .. n`` of the hash multiplier and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) <= n:
        steps = np.ones((2, 1 << max(16, int(n).bit_length())), np.uint64)
        steps[0, 1:], steps[1, 1:] = _MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)
        _powers[:] = np.cumprod(steps, axis=1)
    return _powers[0][: n + 1], _powers[1][: n + 1]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``codes[start:end]``; equal ranges have equal hashes wherever they stand."""
    up, down = powers(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte ranges of all words; row ``i`` has words ``first[i]:first[i + 1]``."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)
