"""Compile byte patterns into minimal deterministic automata (transition arrays).

Patterns use a small part of the usual regular-expression syntax: characters,
``\\xHH`` and escaped punctuation, classes, groups ``(?:...)`` and ``(?i:...)``
(letters in either case), ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}``, ``{m,n}``.
Each pattern becomes a non-deterministic automaton; subset construction makes
one deterministic automaton of all of them, and equal states are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """State 0 is the start. ``moves[state, kind[byte]]`` is the next state, -1 if there is none.

    ``accepts[state, i]`` tells that a match of pattern ``i`` ends here.
    """

    kind: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray


class _Nfa:
    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.step: list[tuple[np.ndarray, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.step.append(None)
        return len(self.free) - 1

    def closure(self, states) -> frozenset[int]:
        todo = list(states)
        found = set(todo)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


class _Pattern:
    """Recursive reader; every ``add`` function appends a fragment to the automaton."""

    def __init__(self, text: str) -> None:
        self.text, self.at = text, 0

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self, expected: str = "") -> str:
        char = self.peek()
        if not char or (expected and char != expected):
            raise ValueError(f"pattern {self.text!r}: expected {expected or 'more'} at {self.at}")
        self.at += 1
        return char

    def choice(self, fold: bool):
        ways = [self.sequence(fold)]
        while self.peek() == "|":
            self.take()
            ways.append(self.sequence(fold))
        return ("or", ways) if len(ways) > 1 else ways[0]

    def sequence(self, fold: bool):
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom(fold)))
        return ("then", parts)

    def repeated(self, part):
        char = self.peek()
        if char in ("?", "*", "+"):
            self.take()
            return ("times", part, int(char == "+"), 1 if char == "?" else None)
        if char == "{":
            end = self.text.index("}", self.at)
            low, comma, high = self.text[self.at + 1 : end].partition(",")
            self.at = end + 1
            return ("times", part, int(low), int(high) if high else None if comma else int(low))
        return part

    def atom(self, fold: bool):
        char = self.take()
        if char == "(":
            self.take("?")
            inner = fold or self.peek() == "i"
            if self.peek() == "i":
                self.take()
            self.take(":")
            part = self.choice(inner)
            self.take(")")
            return part
        members = np.zeros(256, bool)
        if char == "[":
            while self.peek() != "]":
                low = high = self.code(self.take())
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    high = self.code(self.take())
                members[low : high + 1] = True
            self.take("]")
        else:
            members[self.code(char)] = True
        if fold:
            both = members[65:91] | members[97:123]
            members[65:91] = members[97:123] = both
        return ("byte", members)

    def code(self, char: str) -> int:
        if char != "\\":
            return ord(char)
        escaped = self.take()
        if escaped != "x":
            return ord(escaped)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)


def _build(nfa: _Nfa, part, start: int) -> int:
    """Append ``part`` behind ``start``; the state where it ends."""
    if part[0] == "byte":
        end = nfa.state()
        nfa.step[start] = (part[1], end)
        return end
    if part[0] == "then":
        for inner in part[1]:
            begin = nfa.state()
            nfa.free[start].append(begin)
            start = _build(nfa, inner, begin)
        return start
    if part[0] == "or":
        end = nfa.state()
        for inner in part[1]:
            begin = nfa.state()
            nfa.free[start].append(begin)
            nfa.free[_build(nfa, inner, begin)].append(end)
        return end
    _, inner, least, most = part
    for _ in range(least):
        begin = nfa.state()
        nfa.free[start].append(begin)
        start = _build(nfa, inner, begin)
    end = nfa.state()
    nfa.free[start].append(end)
    for _ in range(1 if most is None else most - least):
        begin = nfa.state()
        nfa.free[start].append(begin)
        start = _build(nfa, inner, begin)
        nfa.free[start].append(end)
        if most is None:
            nfa.free[start].append(begin)
    return end


def compile_patterns(patterns: list[str], anywhere: bool) -> Automaton:
    """One minimal automaton of all ``patterns``; with ``anywhere`` a match may begin at any byte."""
    nfa, begins, ends = _Nfa(), [], []
    for text in patterns:
        reader = _Pattern(text)
        tree = reader.choice(False)
        if reader.peek():
            raise ValueError(f"pattern {text!r}: unexpected {reader.peek()!r}")
        begins.append(nfa.state())
        ends.append(_build(nfa, tree, begins[-1]))
    # Bytes that no pattern tells apart share a column.
    members = np.array([step[0] for step in nfa.step if step], bool)
    _, sample, kind = np.unique(members, axis=1, return_index=True, return_inverse=True)
    start = nfa.closure(begins)
    known, rows, todo = {start: 0}, [], [start]
    while todo:
        row = []
        here = todo.pop(0)
        steps = [nfa.step[s] for s in here if nfa.step[s]]
        for byte in sample:
            reached = nfa.closure(target for accepted, target in steps if accepted[byte])
            reached = reached | start if anywhere else reached
            if reached and reached not in known:
                known[reached] = len(known)
                todo.append(reached)
            row.append(known[reached] if reached else -1)
        rows.append(row)
    accepts = np.array([[end in states for end in ends] for states in known])
    return _minimal(kind.ravel(), np.array(rows), accepts)


def _minimal(kind: np.ndarray, moves: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states until those that remain differ in what they accept now or later."""
    group = np.unique(accepts, axis=0, return_inverse=True)[1].ravel()
    while True:
        after = np.where(moves < 0, -1, group[moves])
        finer = np.unique(np.column_stack([group, after]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first = np.unique(group, return_index=True)
    order = np.argsort(first)  # the start state was found first and stays number 0
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    kept = first[order]
    return Automaton(kind, np.where(moves[kept] < 0, -1, number[group[moves[kept]]]), accepts[kept])
