"""Find secrets in text with one automaton for all rules.

The patterns of all rules are compiled into a single minimal automaton, which
reads every byte of a text once. Texts are cut into lanes at bytes that no
pattern can contain, where the automaton is always back at its start; one
array step then advances all lanes by a byte. Around each place where the
automaton reports a match, the automaton of the rule finds its exact span:
leftmost, longest, without overlaps within a rule.

Spans count code points, the end is exclusive. A null text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from twinmark.llm import automaton, text_batches


@dataclass(frozen=True)
class Rule:
    """``pattern`` takes text; what it takes is a secret if ``secret`` (stricter) fits the same span."""

    name: str
    pattern: str
    secret: str


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN + "{6,}"),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24,}"),
)
# Well-known shapes of service tokens and of private key files.
MORE_RULES = (
    Rule("service", r"(?:gh[opsu]_|xox[abp]-|sk_live_)[A-Za-z0-9-]+", r"(?:gh[opsu]_|xox[abp]-|sk_live_)[A-Za-z0-9-]{16,}"),
    Rule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH )?PRIVATE KEY-----", r"-----BEGIN (?:RSA |EC |OPENSSH )?PRIVATE KEY-----"),
)

# Bytes of a lane, and the number of lanes below which they are finished one by one.
_LANE, _FEW = 512, 16

SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


class Scanner:
    """Compiled rules, ready to be sent to tasks."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.names = [rule.name for rule in rules]
        self.all = automaton.compile_patterns([rule.pattern for rule in rules], anywhere=True)
        self.ends = self.all.accepts.any(axis=1)
        self.resets = (self.all.moves == 0).all(axis=0)[self.all.kind]
        self.own = []
        for rule in rules:
            one = automaton.compile_patterns([rule.pattern, rule.secret], anywhere=False)
            table = one.moves[:, one.kind]
            self.own.append((table.tolist(), one.accepts.tolist(), (table[0] >= 0).tolist()))

    def reports(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where some pattern ends, and all places where the automaton starts anew."""
        fresh = np.union1d(np.flatnonzero(self.resets[data]) + 1, offsets)
        near = np.searchsorted(fresh, np.arange(0, len(data), _LANE))
        starts = np.union1d(fresh[near[near < len(fresh)]], offsets)
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[:-1][order], lengths[order]
        codes, width = self.all.kind[data].astype(np.int32), self.all.moves.shape[1]
        moves = (self.all.moves * width).astype(np.int32).ravel()
        ends = np.repeat(self.ends, width)
        state, found, t = np.zeros(len(starts), np.int32), [], 0
        running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        while t < len(running) and running[t] >= _FEW:
            n = running[t]
            here = moves[state[:n] + codes[starts[:n] + t]]
            state[:n] = here
            hit = ends[here]
            if hit.any():
                found.append(starts[:n][hit] + t)
            t += 1
        step, stops = moves.tolist(), ends.tolist()
        for lane in range(running[t] if t < len(running) else 0):
            now, begin = int(state[lane]), int(starts[lane])
            for place, code in enumerate(codes[begin + t : begin + int(lengths[lane])].tolist(), begin + t):
                now = step[now + code]
                if stops[now]:
                    found.append(np.array([place]))
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64), fresh

    def spans(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, its secrets by start, then by order of the rules."""
        data, offsets = text_batches.utf8(texts)
        result: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        if not len(data):
            return result
        places, fresh = self.reports(data, offsets)
        # Code points are counted on from the last find, once per text.
        counted_row, counted, before = -1, 0, 0
        # No match crosses a fresh start, so each stretch between two of them stands alone.
        for stretch in np.unique(np.searchsorted(fresh, places, "right")):
            begin, end = int(fresh[stretch - 1]), int(fresh[stretch])
            row = int(np.searchsorted(offsets, begin, "right")) - 1
            found = self._exact(data[begin:end].tolist())
            if found:
                if row != counted_row:
                    counted_row, counted, before = row, int(offsets[row]), 0
                before += int(np.count_nonzero((data[counted:begin] & 0xC0) != 0x80))
                counted = begin
                # Only the last byte of a stretch can be part of a wider character.
                result[row] += [{"kind": self.names[r], "start": before + s, "end": before + e} for s, e, r in found]
        return result

    def _exact(self, stretch: list[int]) -> list[tuple[int, int, int]]:
        found = []
        for rule, (table, accepts, begins) in enumerate(self.own):
            start = 0
            while start < len(stretch):
                if not begins[stretch[start]]:
                    start += 1
                    continue
                state, place, end, secret = 0, start, 0, False
                while place < len(stretch):
                    state = table[state][stretch[place]]
                    if state < 0:
                        break
                    place += 1
                    if accepts[state][0]:
                        end, secret = place, accepts[state][1]
                if secret:
                    found.append((start, end, rule))
                start = end or start + 1
        return sorted(found, key=lambda x: (x[0], x[2]))


def with_spans(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, text_col: str = "text", spans_col: str = "secrets"
) -> DataFrame:
    """``docs`` plus the list of secrets (kind, start, end) of every whole text."""
    scanner = Scanner(rules)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return text_batches.with_columns(
        docs, text_col, [StructField(spans_col, SPANS)], lambda texts: [pa.array(scanner.spans(texts), kind)]
    )
