"""Repair the turn structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Every turn can be kept (cost 0), given the role
that fits (1) or deleted (2), and empty turns can be inserted anywhere (5).
Blank and repeated turns must go; a turn that breaks off costs 5 unless it goes.
Of equally cheap repairs the one whose letters (D, I, K, R in order) sort first
is taken.

The cheapest repair is a shortest path through four grammar states. Its costs to
go, less their minimum, form a few dozen vectors, so the step over every block
of three turns is a table lookup (the Four-Russians method). Costs run from the
end to the start; the blocks are then expanded backward again, and the first
letter that keeps the cost is taken from the start on.

All of this reads narrow rows without text, sorted over many tasks. A piece of a
conversation maps the vector behind it to the one before it, so a conversation
that spans tasks is solved in each, and the driver only links the pieces at the
borders (two small tables a task).

Turns are ordered by turn number (nulls first), then role and text; equal rows
count as copies. A null role or text is one space. Columns other than the four
named ones are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from twinmark import session

DELETE, INSERT, RELABEL, BROKEN_OFF = 2, 5, 1, 5

# Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
# State after the turn that fits next, whose role is user or assistant.
FITTING = (ASKED, ASKED, ANSWERED, ASKED)
# State after a kept turn, by initial of its role.
KEPT = {"s": {START: OPENED}, "u": {START: ASKED, OPENED: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}

# Symbols: four kinds of role, the same broken off, a turn that must go, and filling.
_GOES, _FILLING, _SYMBOLS = 8, 9, 10
_BLOCK = 3
_AT_END = (0, 2 * INSERT, INSERT, 0)

_SPACES = " \t\n\v\f\r"
_ORDER = ["_conv", "_turn", "_role", "_head", "_text"]
_ROW_BITS = 33


def _edits(symbol: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """``(letter, cost to go, next state)`` of the edits that use up a turn."""
    yield "D", DELETE + after[state], state
    if symbol < _GOES:
        kept, broken = (*KEPT.values(), {})[symbol % 4], BROKEN_OFF if symbol >= 4 else 0
        if state in kept:
            yield "K", broken + after[kept[state]], kept[state]
        yield "R", broken + RELABEL + after[FITTING[state]], FITTING[state]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to go in front of a turn, insertions included, from those behind it."""
    if symbol == _FILLING:
        return after
    costs = [min(cost for _, cost, _ in _edits(symbol, state, after)) for state in range(4)]
    for _ in range(4):
        costs = [min(costs[s], INSERT + costs[FITTING[s]]) for s in range(4)]
    return tuple(costs)


def _letters(symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first letters of the cheapest repair up to and including this turn, and the state behind it."""
    if symbol == _FILLING:
        return "", state
    costs, letters = _before(symbol, after), ""
    while True:
        fits = {letter: target for letter, cost, target in _edits(symbol, state, after) if cost == costs[state]}
        if INSERT + costs[FITTING[state]] == costs[state]:
            fits["I"] = state
        letter = min(fits)
        letters += letter
        if letter != "I":
            return letters, fits[letter]
        state = FITTING[state]


@cache
def _tables() -> dict:
    """Steps over one symbol and over every block of symbols, for all cost vectors that occur."""
    vectors, steps = [_AT_END], {}
    for vector in vectors:
        for symbol in range(_SYMBOLS):
            costs = _before(symbol, vector)
            least = tuple(c - min(costs) for c in costs)
            if least not in vectors:
                vectors.append(least)
            steps[symbol, vectors.index(vector)] = vectors.index(least)
    step = np.array([[steps[s, v] for v in range(len(vectors))] for s in range(_SYMBOLS)], np.int16)
    cells = [[[_letters(s, q, v) for q in range(4)] for v in vectors] for s in range(_SYMBOLS)]
    letters = np.array([[[c[0] for c in row] for row in rows] for rows in cells], object)
    moves = np.array([[[c[1] for c in row] for row in rows] for rows in cells], np.int8)

    blocks = np.array(list(itertools.product(range(_SYMBOLS), repeat=_BLOCK)))
    behind = np.tile(np.arange(len(vectors), dtype=np.int16), (len(blocks), 1))
    inner = []
    for place in reversed(range(_BLOCK)):
        inner.append(behind)
        behind = step[blocks[:, place, None], behind]
    states = np.tile(np.arange(4, dtype=np.int8), (len(blocks), len(vectors), 1))
    for place in range(_BLOCK):
        states = moves[blocks[:, place, None, None], inner[_BLOCK - 1 - place][:, :, None], states]
    return {"step": step, "letters": letters, "moves": moves, "block_step": behind, "block_moves": states, "n": len(vectors)}


def _solve(blocks: np.ndarray, first: np.ndarray, behind: np.ndarray, state: np.ndarray):
    """Run many conversations at once; conversation ``i`` has blocks ``first[i]:first[i + 1]``.

    Takes the cost vector behind each and its state at the start. Returns the
    vector behind and the state before every block, and each conversation's
    vector at the start and state at the end.
    """
    tables, length = _tables(), np.diff(first)
    longest_first = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[longest_first], -np.arange(length.max(initial=0)), "left")
    vectors, states = np.zeros(len(blocks), np.int16), np.zeros(len(blocks), np.int8)
    behind, state = behind.astype(np.int16), state.astype(np.int8)
    for done, many in enumerate(active):
        who = longest_first[:many]
        at = first[who + 1] - 1 - done
        vectors[at] = behind[who]
        behind[who] = tables["block_step"][blocks[at], behind[who]]
    for done, many in enumerate(active):
        who = longest_first[:many]
        at = first[who] + done
        states[at] = state[who]
        state[who] = tables["block_moves"][blocks[at], vectors[at], state[who]]
    return vectors, states, behind, state


class _Piece:
    """The rows of one task, at least one: ``first`` row of each conversation, its symbols in blocks."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        self.rows = pa.Table.from_batches(batches).combine_chunks()
        conv = pc.dictionary_encode(self.rows.column("_conv").chunk(0), null_encoding="encode").indices.to_numpy()
        self.first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        copies = self.rows.column("_copies").to_numpy()
        # Copies behind the first are repeated turns.
        self.row_end = np.cumsum(copies)
        row_start = self.row_end - copies
        symbols = np.full(self.row_end[-1], _GOES)
        symbols[row_start] = self.rows.column("_symbol").to_numpy()
        # Fill every conversation up to whole blocks.
        starts = row_start[self.first]
        length = np.diff(np.append(starts, len(symbols)))
        self.blocks_first = np.append(0, np.cumsum(-(-length // _BLOCK)))
        shift = np.repeat(self.blocks_first[:-1] * _BLOCK - starts, length)
        self.place = np.arange(len(symbols)) + shift
        self.symbols = np.full(self.blocks_first[-1] * _BLOCK, _FILLING)
        self.symbols[self.place] = symbols
        self.symbols = self.symbols.reshape(-1, _BLOCK)
        self.blocks = self.symbols @ (_SYMBOLS ** np.arange(_BLOCK - 1, -1, -1))

    def edge(self, which: int) -> tuple[bytes, bytes]:
        """How the first (0) or last (-1) conversation maps what is behind it: vectors, and states by vector."""
        n = _tables()["n"]
        own = self.blocks[self.blocks_first[which if which == 0 else -2] : self.blocks_first[1 if which == 0 else -1]]
        # A slice of all vectors at a time bounds the memory for long pieces.
        at_once = max(1, 20_000_000 // (4 * len(own)))
        left, out = [], []
        for begin in range(0, n, at_once):
            behind = np.repeat(np.arange(begin, min(n, begin + at_once)), 4)
            state = np.tile(np.arange(4), len(behind) // 4)
            _, _, before, after = _solve(np.tile(own, len(behind)), np.arange(len(behind) + 1) * len(own), behind, state)
            left.append(before[::4])
            out.append(after)
        return np.concatenate(left).astype(np.int16).tobytes(), np.concatenate(out).astype(np.int8).tobytes()

    def letters(self, behind: np.ndarray, state: np.ndarray, ends: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Edits of every row, those behind the last one included, and the grammar state before each row."""
        tables = _tables()
        vectors, states, _, last = _solve(self.blocks, self.blocks_first, behind, state)
        inner = np.empty(self.symbols.shape, np.int16)
        for place in reversed(range(_BLOCK)):
            inner[:, place] = vectors
            vectors = tables["step"][self.symbols[:, place], vectors]
        found, before = np.empty(self.symbols.shape, object), np.empty(self.symbols.shape, np.int8)
        for place in range(_BLOCK):
            cell = self.symbols[:, place], inner[:, place], states
            found[:, place], before[:, place] = tables["letters"][cell], states
            states = tables["moves"][cell]
        each, before = found.reshape(-1)[self.place], before.reshape(-1)[self.place]
        start = np.append(0, self.row_end[:-1])
        edits = [each[a] if b == a + 1 else "".join(each[a:b]) for a, b in zip(start.tolist(), self.row_end.tolist())]
        for end, state_, closed in zip(np.append(self.first[1:], len(edits)) - 1, last, ends):
            if closed:
                edits[end] += "I" * (_AT_END[state_] // INSERT)
        return edits, before[start]


def _narrow(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The ordering columns of every turn (a digest stands for the text) and the text itself."""
    text = F.coalesce(F.col(text_col), F.lit(" "))
    return turns.select(
        F.col(conv_col).alias("_conv"),
        F.col(turn_col).cast("long").alias("_turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("_role"),
        F.substring(text, 1, 12).alias("_head"),
        F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("_text"),
        text.alias("_words"),
    )


def _fault(text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(_SPACES)), F.lit(1))
    return F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")


def edits(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One narrow row per distinct turn of a conversation, with its fault and the edits of the cheapest repair.

    ``_copies`` equal turns share a row; the first has ``_fault``, the others are
    duplicates. ``_edits`` has a letter for each of them and for the turns
    inserted next to them; ``_state`` is the grammar state in front.
    """
    spark = turns.sparkSession
    session.checkpoint_root(spark)
    rows = _narrow(turns, conv_col, turn_col, role_col, text_col)
    copies = rows.withColumn("_fault", _fault(F.col("_words"))).groupBy(*_ORDER, "_fault").agg(F.count(F.lit(1)).alias("_copies"))
    # The earliest turn number with this role and text; null sorts first.
    earliest = copies.groupBy(*[F.col(c).alias(f"{c}_") for c in ("_conv", "_role", "_text")]).agg(
        F.min(F.struct(F.col("_turn").isNotNull(), "_turn")).alias("_first"), F.count(F.lit(1)).alias("_turns")
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in ("_conv", "_role", "_text")]
    later = ~F.struct(F.col("_turn").isNotNull(), "_turn").eqNullSafe(F.col("_first"))
    flagged = copies.join(earliest.where(F.col("_turns") > 1), same[0] & same[1] & same[2], "left").withColumn(
        "_fault", F.when(F.col("_fault").eqNullSafe("blank"), "blank").when(F.col("_first").isNotNull() & later, "duplicate").otherwise(F.col("_fault"))
    )
    initial = F.substring("_role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = F.when(F.col("_fault").isin("blank", "duplicate"), _GOES).otherwise(
        kind + F.when(F.col("_fault") == "truncated", 4).otherwise(0)
    )
    placed = (
        flagged.select(*_ORDER, "_fault", "_copies", symbol.cast("int").alias("_symbol"))
        .repartitionByRange(*_ORDER)
        .sortWithinPartitions(*_ORDER)
        .checkpoint()
        .withColumn("_row", F.monotonically_increasing_id())
    )

    needed = placed.select("_conv", "_row", "_copies", "_symbol")
    conv_type = placed.schema["_conv"].dataType.simpleString()

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if any(batch.num_rows for batch in batches):
            piece = _Piece(batches)
            ends = [(0, piece.edge(0))] + ([(1, piece.edge(-1))] if len(piece.first) > 1 else [])
            part = piece.rows.column("_row")[0].as_py() >> _ROW_BITS
            conv = piece.rows.column("_conv").chunk(0).take(pa.array([int(piece.first[-end]) for end, _ in ends]))
            yield pa.RecordBatch.from_arrays(
                [
                    conv,
                    pa.array([part] * len(ends), pa.int64()),
                    pa.array([end for end, _ in ends], pa.int32()),
                    pa.array([tables[0] for _, tables in ends]),
                    pa.array([tables[1] for _, tables in ends]),
                ],
                names=["conv", "part", "end", "vectors", "states"],
            )

    found = needed.mapInArrow(edges, f"conv {conv_type}, part long, end int, vectors binary, states binary")
    borders = _link(sorted(found.collect(), key=lambda r: (r.part, r.end)))
    names = placed.columns

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if any(batch.num_rows for batch in batches):
            piece = _Piece(batches)
            n = len(piece.first)
            behind, state, ends = np.zeros(n, int), np.full(n, START), np.full(n, True)
            for end, (vector, before, closed) in borders[piece.rows.column("_row")[0].as_py() >> _ROW_BITS].items():
                behind[-end], state[-end], ends[-end] = vector, before, closed
            letters, states = piece.letters(behind, state, ends)
            table = piece.rows.append_column("_edits", pa.array(letters, pa.string()))
            yield from table.append_column("_state", pa.array(states.astype(np.int32))).select([*names, "_edits", "_state"]).to_batches(10_000)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema) + ", _edits string, _state int"
    return placed.mapInArrow(solved, schema)


def _link(pieces: list) -> dict[int, dict[int, tuple[int, int, bool]]]:
    """Vector behind, state in front and whether the conversation ends, for the border pieces of every task."""
    n = _tables()["n"]
    behind, ends = [0] * len(pieces), [True] * len(pieces)
    for i in reversed(range(len(pieces) - 1)):
        if pieces[i].conv == pieces[i + 1].conv:
            behind[i], ends[i] = int(np.frombuffer(pieces[i + 1].vectors, np.int16)[behind[i + 1]]), False
    found: dict[int, dict[int, tuple[int, int, bool]]] = {}
    state = START
    for i, piece in enumerate(pieces):
        if i and ends[i - 1]:
            state = START
        found.setdefault(piece.part, {})[piece.end] = (behind[i], state, ends[i])
        state = int(np.frombuffer(piece.states, np.int8).reshape(n, 4)[behind[i], state])
    return found


def _with_texts(turns: DataFrame, columns: tuple[str, str, str, str], by: list[str]) -> DataFrame:
    """Every row of :func:`edits`, followed by its turns with their text, sorted and partitioned by ``by``."""
    both = edits(turns, *columns).unionByName(_narrow(turns, *columns), allowMissingColumns=True)
    dealt = both.repartition("_conv") if by == ["_conv"] else both.repartitionByRange(*by)
    return dealt.sortWithinPartitions(*_ORDER, F.col("_edits").isNull())


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str]]:
    """Each row of edits with the text of its turn; copies are passed over."""
    decided = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["_edits"] is not None:
                decided = row
            elif decided is not None:
                yield decided, row["_words"]
                decided = None


def _left(row: dict, text: str) -> Iterator[tuple[str, str]]:
    """``(role, text)`` of the turns that the edits of one row leave."""
    state = row["_state"]
    for letter in row["_edits"]:
        if letter == "K":
            yield row["_role"], text
            state = KEPT[row["_role"][:1]][state]
        elif letter != "D":
            state = FITTING[state]
            yield "user" if state == ASKED else "assistant", "" if letter == "I" else text


def repaired(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conversation, place, part, turn, role, text)``: the turns of the repaired conversations.

    ``place`` and ``part`` order them. An inserted turn has the number of the turn it stands next to.
    """
    rows = _with_texts(turns, (conv_col, turn_col, role_col, text_col), _ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text in _matched(batches):
            left = list(_left(row, text))
            if left:
                same = [[row[name]] * len(left) for name in ("_conv", "_row")]
                numbers = [range(len(left)), [row["_turn"]] * len(left)]
                arrays = [pa.array(same[0], conv_type), pa.array(same[1], pa.int64()), pa.array(numbers[0], pa.int32())]
                arrays += [pa.array(numbers[1], pa.int64()), *(pa.array(x, pa.string()) for x in zip(*left))]
                yield pa.RecordBatch.from_arrays(arrays, names=["_conv", "place", "part", "_turn", "_role", "_words"])

    conv_type = to_arrow_type(rows.schema["_conv"].dataType)
    schema = f"_conv {rows.schema['_conv'].dataType.simpleString()}, place long, part int, _turn long, _role string, _words string"
    found = rows.mapInArrow(run, schema)
    return found.toDF(conv_col, "place", "part", turn_col, role_col, text_col)


class _Summary:
    """Running figures of one conversation, whose rows come in order."""

    def __init__(self, conv: object) -> None:
        self.conv, self.counts = conv, dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turns, self.first, self.last, self.role = 0, None, None, None
        self.audit, self.digest, self.begun = [], hashlib.sha256(), False

    def add(self, row: dict, text: str) -> None:
        letters, copies, fault = row["_edits"], row["_copies"], row["_fault"]
        if row["_turn"] is not None and row["_turn"] != self.last:
            self.turns, self.last = self.turns + 1, row["_turn"]
            self.first = row["_turn"] if self.first is None else self.first
        initial = row["_role"][:1]
        self.counts["illegal"] += copies - 1 + (self.role is not None and self.role + initial not in ("su", "ua", "au"))
        self.role = initial
        if fault:
            self.counts[fault] += 1
        self.counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.counts["cost"] += sum({"D": DELETE, "I": INSERT, "R": RELABEL, "K": 0}[letter] for letter in letters)
        self.counts["cost"] += BROKEN_OFF * (fault == "truncated" and letters.lstrip("I")[:1] != "D")
        self.audit.append(letters)
        for role, words in _left(row, text):
            self.digest.update(f"{chr(10) * self.begun}{role}:{words}".encode("utf-8", "surrogatepass"))
            self.begun = True

    def values(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def summaries(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Per conversation its faults, the cost and letters of its repair and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other. The digest covers ``role:text`` lines in order, so one
    task streams all turns of a conversation, of which it holds the letters only.
    """
    rows = _with_texts(turns, (conv_col, turn_col, role_col, text_col), ["_conv"])
    conv_type = to_arrow_type(rows.schema["_conv"].dataType)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple]) -> pa.RecordBatch:
            types = [conv_type, *[pa.int64()] * len(numbers), pa.string(), pa.string()]
            arrays = [pa.array(column, type_) for column, type_ in zip(zip(*found), types)]
            return pa.RecordBatch.from_arrays(arrays, names=["_conv", *numbers, "audit", "repaired_sha256"])

        found, current = [], None
        for row, text in _matched(batches):
            if current is None or current.conv != row["_conv"]:
                if current:
                    found.append(current.values())
                current = _Summary(row["_conv"])
            current.add(row, text)
            if len(found) >= 1_000:
                yield batch(found)
                found = []
        if current:
            yield batch([*found, current.values()])

    schema = f"_conv {rows.schema['_conv'].dataType.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("_conv", conv_col)
