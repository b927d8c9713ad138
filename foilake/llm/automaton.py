"""One deterministic automaton that finds where matches of several byte patterns start.

The patterns are regular expressions of literals, classes, groups, ``|`` and the
repeats ``? * + {n} {n,} {n,m}``. Their reversed forms run together from the end
of a text to its start. After each byte the state tells for every pattern
whether a match starts there, so one pass serves all of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from operator import length_hint

_TOKEN = re.compile(rb"\[(?:\\.|[^\]\\])+\]|\\x[0-9a-fA-F]{2}|\\.|\{\d+(?:,\d*)?\}|.", re.DOTALL)


class _Builder:
    """Non-deterministic states of reversed patterns: byte edges and empty edges."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Lay the reversed tree out from ``start`` and return where it ends."""
        kind, *parts = tree
        if kind == "set":
            end = self.state()
            self.steps[start].append((parts[0], end))
            return end
        if kind == "all":
            for part in reversed(parts[0]):
                start = self.add(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in parts[0]:
                self.free[self.add(part, start)].append(end)
            return end
        part, least, most = parts
        for _ in range(least):
            start = self.add(part, start)
        end = self.state()
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            start = loop
        for _ in range((most or least) - least):
            self.free[start].append(end)
            start = self.add(part, start)
        self.free[start].append(end)
        return end


def _parse(pattern: bytes, ignore_case: bool) -> tuple:
    tokens = _TOKEN.findall(pattern)
    tokens.reverse()

    def bytes_of(token: bytes) -> frozenset[int]:
        test = re.compile(token if len(token) > 1 else re.escape(token), re.IGNORECASE if ignore_case else 0)
        return frozenset(b for b in range(256) if test.fullmatch(bytes([b])))

    def choice() -> tuple:
        options: list[list[tuple]] = [[]]
        while tokens and tokens[-1] != b")":
            token = tokens.pop()
            if token == b"|":
                options.append([])
            elif token == b"(":
                options[-1].append(choice())
                tokens.pop()
            elif token in (b"?", b"*", b"+") or re.fullmatch(rb"\{\d.*\}", token):
                least, most = {b"?": (0, 1), b"*": (0, None), b"+": (1, None)}.get(token, (0, 0))
                if token[0] == 123:
                    low, comma, high = token[1:-1].partition(b",")
                    least, most = int(low), int(high) if high else None if comma else int(low)
                options[-1].append(("repeat", options[-1].pop(), least, most))
            else:
                options[-1].append(("set", bytes_of(token)))
        return ("any", [("all", o) for o in options])

    return choice()


class StartFinder:
    """``find(data)`` lists ``(position, patterns)`` from the end to the start; bit ``i`` of ``patterns`` is pattern ``i``.

    Of a long run that a pattern like ``[0-9a-f]{24,}`` matches from each of its
    bytes on, only the first is listed.
    """

    def __init__(self, patterns: list[tuple[bytes, bool]]) -> None:
        builder = _Builder()
        start = builder.state()
        ends = {}
        self.runs = 0  # patterns that are a run of one class: the first of adjoining starts stands for all
        for i, (pattern, ignore_case) in enumerate(patterns):
            tree = _parse(pattern, ignore_case)
            ends[builder.add(tree, start)] = 1 << i
            match tree:
                case ("any", [("all", [("repeat", ("set", _), _, None)])]):
                    self.runs |= 1 << i
        # Bytes that no pattern tells apart share a column.
        groups: dict[tuple, list[int]] = defaultdict(list)
        sets = list({s for steps in builder.steps for s, _ in steps})
        for b in range(256):
            groups[tuple(b in s for s in sets)].append(b)
        columns = list(groups.values())
        self.column = bytes(next(i for i, g in enumerate(columns) if b in g) for b in range(256))

        def closure(states: set[int]) -> frozenset[int]:
            todo = list(states)
            while todo:
                for s in builder.free[todo.pop()]:
                    if s not in states:
                        states.add(s)
                        todo.append(s)
            return frozenset(states)

        first = closure({start})
        number, table, found = {first: 0}, [], [first]
        for states in found:  # grows while it is read
            row = []
            for group in columns:
                after = closure({start} | {t for s in states for allowed, t in builder.steps[s] if group[0] in allowed})
                if after not in number:
                    number[after] = len(found)
                    found.append(after)
                row.append(number[after])
            table.append(row)
        marks = [sum(bit for end, bit in ends.items() if end in states) for states in found]
        self.table, self.marks = _minimise(table, marks)

    def rows(self) -> list:
        """Linked rows: a row's entry for a column is the next row, its last entry the patterns that start here."""
        linked: list[list] = [[] for _ in self.table]
        for row, out, mark in zip(self.table, linked, self.marks, strict=True):
            out.extend([*(linked[i] for i in row), mark])
        return linked[0]

    def find(self, data: bytes, rows: list) -> list[tuple[int, int]]:
        out = []
        row = rows
        left = iter(data.translate(self.column)[::-1])
        for column in left:
            row = row[column]
            if row[-1]:
                at = length_hint(left)
                if out and out[-1] == (at + 1, row[-1]) and not row[-1] & ~self.runs:
                    out.pop()
                out.append((at, row[-1]))
        return out


def _minimise(table: list[list[int]], marks: list[int]) -> tuple[list[list[int]], list[int]]:
    """Merge states that no continuation tells apart; the first state stays first."""
    block = marks
    count = len(set(block))
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *(block[t] for t in row)), len(names)) for s, row in enumerate(table)]
        if len(names) == count:
            break
        count = len(names)
    first = {b: s for s, b in reversed(list(enumerate(block)))}
    return [[block[t] for t in table[first[b]]] for b in range(count)], [marks[first[b]] for b in range(count)]
