"""Count the tokens of whole texts without making their ids.

Byte-level tokenizers split a text into pre-tokens and never form a token across
two of them. Every task keeps a table of pre-tokens and their number of tokens.
Texts are cut and hashed as arrays; only pre-tokens that the table does not hold
yet go through the tokenizer, each once, and a document's count is the sum over
its pre-tokens. Nothing is shuffled: per-document frequencies would take more
room than the texts.

A pre-token here runs up to the next white space that follows another character,
so it is a word with the space in front and the punctuation behind. Special
tokens written out in a text count as one token, as the tokenizer's library has it.

A null or empty text has no tokens. An existing column of the same name is replaced.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from twinmark.llm import text_batches

TOKENIZER = "byte_bpe_50k.json"
# Pre-tokens that a task remembers; the table starts anew beyond.
_REMEMBERED = 2_000_000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        spec = file.read()
    fields = json.loads(spec)
    splitter, added = fields.get("pre_tokenizer") or {}, fields.get("added_tokens") or []
    spaced = any(token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"])) for token in added)
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or fields.get("normalizer") or spaced:
        raise ValueError("needs a byte-level tokenizer that leaves texts unchanged and splits them before spaces")
    return spec


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all pre-tokens; every text begins one.

    White space begins a pre-token after a visible ASCII character or a letter of
    two or three bytes. After the rarer kinds of white space it does not.
    """
    begins = np.zeros(len(data) + 1, bool)
    before = np.zeros(len(data), bool)
    before[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    before[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    before[3:] |= (data[:-3] >= 0xE4) & (data[:-3] <= 0xED)
    begins[:-1] = text_batches.IS_SPACE[data] & before
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


@cache
def _counter(spec: str) -> Callable[[pa.Array], np.ndarray]:
    """Counts the tokens of every text; one per worker, which remembers the pre-tokens it has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    known = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]

    def count(texts: pa.Array) -> np.ndarray:
        data, offsets = text_batches.utf8(texts)
        starts = cuts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = text_batches.range_hashes(text_batches.byte_codes(data), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, known[0], assume_unique=True)
        raw = data.tobytes()
        strings = [raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in first[new]]
        sizes = [len(encoded.ids) for encoded in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        if len(known[0]) + len(sizes) > _REMEMBERED:
            keep = np.isin(known[0], distinct, assume_unique=True)
            known[:] = known[0][keep], known[1][keep]
        place = np.searchsorted(known[0], distinct[new])
        known[:] = np.insert(known[0], place, distinct[new]), np.insert(known[1], place, sizes)
        tokens = known[1][np.searchsorted(known[0], distinct)][which]
        total = np.append(0, np.cumsum(tokens))
        return np.diff(total[np.searchsorted(starts, offsets)])

    return count


def with_token_count(
    docs: DataFrame, tokenizer: str | None = None, text_col: str = "text", count_col: str = "n_tokens"
) -> DataFrame:
    """``docs`` plus the number of tokens of every whole text; ``tokenizer`` is the path of a tokenizer file."""
    spec = read_tokenizer(tokenizer)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_counter(spec)(texts), pa.int64())]

    return text_batches.with_columns(docs, text_col, [StructField(count_col, LongType())], compute)
