"""Near-duplicates by SimHash fingerprints and a hierarchical index in Gray order.

A fingerprint takes, for each of 64 bits, the majority among the hashes of the
text's word shingles. Two documents are linked if their fingerprints differ in
few bits, and belong to one group if a chain of links joins them.

Equal fingerprints are merged first. The others are dealt out by the bits they
share: cut into blocks, two fingerprints within the distance agree in at least
two blocks, so they meet under the key made of those two. Inside a key, the
fingerprints are sorted by Gray rank, which puts similar ones side by side.
Runs of them form nodes, and runs of nodes form upper nodes; each node keeps
the bit pattern that all below it share and that no upper node holds yet. A
search walks down from the top, adds up the differences to these patterns, and
drops a whole node as soon as they exceed the distance. It reports a chain of
links per key, not all pairs.

A text without words (null, empty, white space) has the fingerprint zero and is
linked like any other. Only texts link documents: rows that repeat an id, or have
none, can be in different groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from twinmark import session
from twinmark.llm import columns, text_batches
from twinmark.operators import components, skew

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Text bytes fingerprinted at once, and shingles that vote at once; a longer text votes in pieces.
_SLICE_BYTES, _SHINGLES = 1_000_000, 500_000
# Children of an index node.
_FANOUT = 16
# Fingerprints searched for at once, and read before a search starts.
_QUERIES, _READ_ROWS = 20_000, 400_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprint of every text."""
    data, offsets = text_batches.utf8(texts)
    starts, ends, first = text_batches.words(data, offsets)
    n_words = np.diff(first)
    if not len(starts):
        return np.zeros(len(n_words), np.uint64)
    # All words in lower case, one space between neighbours.
    sizes = ends - starts + 1
    begin = np.cumsum(sizes) - sizes
    end = begin + sizes - 1
    plain = np.full(int(sizes.sum()), 0x20, np.uint8)
    keep = np.ones(len(plain), bool)
    keep[end] = False
    plain[keep] = _LOWER[data[~text_batches.IS_SPACE[data]]]
    plain = plain.tobytes()

    count = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), count)
    word = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    last = np.minimum(word + shingle_words, first[row + 1]) - 1
    digest = xxhash.xxh64_intdigest
    votes = np.zeros((len(count), 64), np.int64)
    for at in range(0, len(row), _SHINGLES):
        piece = slice(at, at + _SHINGLES)
        ranges = zip(begin[word[piece]].tolist(), end[last[piece]].tolist())
        hashes = np.array([digest(plain[a:b], HASH_SEED) for a, b in ranges], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        owners, heads = np.unique(row[piece], return_index=True)
        votes[owners] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
    return np.packbits(votes * 2 > count[:, None], axis=1).view(np.uint64).ravel()


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ragged lists: which list each item belongs to, and its place there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class GrayIndex:
    """Index over ``codes``, which are sorted by ``group`` and then by Gray rank."""

    def __init__(self, codes: np.ndarray, group: np.ndarray) -> None:
        self.codes = codes
        same, shared, owner = np.full(len(codes), ~np.uint64(0)), codes, group
        self.levels = []
        while True:
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            self.levels.append((same, shared))
            sizes = np.diff(np.append(heads, len(owner)))
            if sizes.max() <= _FANOUT and len(self.levels) > 1:
                break
            _, place = _spread(sizes)
            cuts = np.flatnonzero(place % _FANOUT == 0)
            ones, zeros = np.bitwise_and.reduceat(shared, cuts), np.bitwise_and.reduceat(~shared & same, cuts)
            same, shared, owner = (ones | zeros) & np.bitwise_and.reduceat(same, cuts), ones, owner[cuts]
            self.levels[-1] += (np.diff(np.append(cuts, len(place))), cuts)
        self.top, self.top_sizes = heads, sizes

    def near(self, queries: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, code)``, as places, that lie in one group and within ``distance``."""
        query, place = _spread(self.top_sizes[groups])
        node = self.top[groups][query] + place
        wanted = self.codes[queries]
        spent, known = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
        for level in range(len(self.levels) - 1, -1, -1):
            same, shared = self.levels[level][:2]
            spent += np.bitwise_count((wanted[query] ^ shared[node]) & same[node] & ~known)
            alive = spent <= distance
            query, node, spent = query[alive], node[alive], spent[alive]
            if level:
                known = same[node]
                sizes, begins = self.levels[level - 1][2:]
                parent, place = _spread(sizes[node])
                query, spent, known, node = query[parent], spent[parent], known[parent], begins[node][parent] + place
        return queries[query], node


def chains(keys: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of one key which lie within ``distance``, directly or over others."""
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes = keys[order], codes[order]
    group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    shared = np.bincount(group)[group] > 1
    codes, group = codes[shared], np.unique(group[shared], return_inverse=True)[1]
    if not len(codes):
        return codes, codes
    index, label = GrayIndex(codes, group), np.arange(len(codes))
    for start in range(0, len(codes), _QUERIES):
        asked = np.arange(start, min(start + _QUERIES, len(codes)))
        left, right = index.near(asked, group[asked], distance)
        while True:
            a, b = label[left], label[right]
            open_ = a != b
            if not open_.any():
                break
            left, right, a, b = left[open_], right[open_], a[open_], b[open_]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    moved = label != np.arange(len(label))
    return codes[moved], codes[label[moved]]


def _keys(distance: int):
    """One key per pair of blocks: number of the pair, then the bits of both blocks."""
    cuts = [round(i * 64 / (distance + 2)) for i in range(distance + 3)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    signed = [(x | y) - (1 << 64) if (x | y) >> 63 else x | y for x, y in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), F.col("code").bitwiseAND(m).alias("bits")) for i, m in enumerate(signed)])


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, code, component_id)``: fingerprint (as a signed long) and smallest id of the group, per row."""
    session.checkpoint_root(docs.sparkSession)
    coded = text_batches.with_columns(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")),
        "_text",
        [StructField("code", LongType())],
        lambda texts: [pa.array(fingerprints(texts, shingle_words).view(np.int64))],
        slice_bytes=_SLICE_BYTES,
    )
    coded = coded.select("_id", "code").checkpoint()
    codes = coded.groupBy("code").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).checkpoint()

    def search(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(more: bool):
            keys, found = (np.concatenate(column) for column in zip(*held))
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1])) if more else len(keys)
            held[:] = [(keys[cut:], found[cut:])]
            left, right = chains(keys[:cut], found[:cut].view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], names=["a", "b"])

        rows, limit = 0, _READ_ROWS
        for batch in batches:
            held.append((batch.column("key").to_numpy(), batch.column("code").to_numpy()))
            rows += batch.num_rows
            if rows >= limit:
                yield links(True)
                rows = len(held[0][0])
                limit = max(_READ_ROWS, 2 * rows)
        if rows:
            yield links(False)

    keyed = codes.select("code", F.explode(_keys(max_distance)).alias("k")).select(F.xxhash64("k.pair", "k.bits").alias("key"), "code")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")
    groups = components.connected_components(links)
    named = codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "_first", "_n", F.coalesce("component", "code").alias("_group")
    )
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    labels = named.join(smallest, "_group").select("code", "component_id")
    hot = skew.hot_key_salts(codes, "code", "_n")
    return skew.salted_join(coded, labels, "code", hot, "_id", "inner").select(F.col("_id").alias(id_col), "code", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each group: one with its smallest id, or any if no row has an id."""
    # Ids can be null or repeated, so a row is known by its id and text together. Null ids come last.
    own = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.sha2(F.col(text_col), 256).alias("text"))
    (row,) = columns.unused(docs, "_row")
    rows = docs.withColumn(row, own)
    groups = near_duplicates(rows, id_col=row, text_col=text_col, **settings)
    dropped = groups.where(F.col(row) != F.col("component_id")).select(row)
    return rows.join(dropped, row, "left_anti").dropDuplicates([row]).select(*docs.columns)
