"""Pack pieces of text into as few sequences of a fixed capacity as possible.

The plan only depends on how many pieces there are of each length, a table no
longer than the capacity. It is made by linear grouping:

1. Large pieces, ordered by length, are put into groups of equal cardinality and
   rounded up to the longest of their group. That leaves few sizes.
2. A linear program finds how often to use each configuration, a choice of
   sizes that fits one sequence. Configurations are generated as they pay off.
3. Pieces take the places of the rounded sizes.
4. What is left, and all small pieces, goes by decreasing length into the fullest
   sequence with room.

Equal sequences are handled as one run with a count, so the plan's size doesn't
grow with the number of pieces. Spark numbers the pieces of each length and
looks each up in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foilake.sources.versions import materialize

Run = tuple[int, list[tuple[int, int]]]  # how many sequences; the length of each place, and the number of the piece that takes it in the first of them


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence for the greatest worth."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i in np.argsort(-worth / sizes):
        size = int(sizes[i])
        for _ in range(capacity // size):
            tried = best[:-size] + worth[i]
            better = np.flatnonzero(tried > best[size:] + 1e-12) + size
            if not len(better):
                break
            best[better], last[better] = tried[better - size], i
    count, left = np.zeros(len(sizes), np.int64), capacity
    while left > 0:
        if last[left] < 0:
            break
        count[last[left]] += 1
        left -= int(sizes[last[left]])
    return count


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int, within: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """``(columns, uses)`` that cover ``counts`` pieces of each size with at most ``1 + within`` times the fewest sequences; uses are fractions."""
    basis = np.diag(capacity // sizes).astype(float)
    uses = counts / np.diag(basis)
    while True:
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, np.maximum(worth, 0), capacity)
        if column @ worth <= 1 + within:  # no column can save more than this share
            return basis.round().astype(np.int64), uses
        change = np.linalg.solve(basis, column)
        ratio = np.divide(uses, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        uses = np.maximum(uses - step * change, 0)
        uses[leaves] = step
        basis[:, leaves] = column


def _take(stock: list[list[int]], n: int) -> list[tuple[int, int, int]]:
    """Take ``n`` pieces, or all that are left, from ``[length, next number, how many]`` entries: ``(length, number, how many)``."""
    out = []
    while n and stock:
        length, number, left = stock[-1]
        used = min(n, left)
        out.append((length, number, used))
        n -= used
        if used == left:
            stock.pop()
        else:
            stock[-1][1:] = number + used, left - used
    return out


def _place_large(stock: list[list[int]], capacity: int, groups: int) -> list[Run]:
    """Runs of sequences by configurations of rounded sizes; the pieces used leave ``stock`` (by increasing length)."""
    total = sum(s[2] for s in stock)
    shares = [_take(stock, -(-total // groups)) for _ in range(groups)]
    grouped = [[list(s) for s in reversed(share)] for share in shares if share]  # longest first as taken, so last again
    sizes = np.array([g[-1][0] for g in grouped])
    columns, uses = configurations(sizes, np.array([sum(s[2] for s in g) for g in grouped], float), capacity)
    runs: list[Run] = []
    for column, use in zip(columns.T, np.floor(uses + 1e-9).astype(int), strict=True):
        places = [_take(grouped[i], int(use)) for i in np.repeat(np.arange(len(column)), column)]
        edges = sorted({0, int(use), *(int(e) for p in places for e in np.cumsum([n for *_, n in p]))})
        for a, b in zip(edges, edges[1:]):
            run = []
            for place in places:
                at = 0
                for length, number, n in place:
                    if at <= a < at + n:
                        run.append((length, number + a - at))
                    at += n
            if run:
                runs.append((b - a, run))
    stock += sorted(s for g in grouped for s in g)
    stock.sort()
    return runs


#: Tokens of equally long pieces that one task numbers at once.
PART_TOKENS = 2_000_000


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 100, small: float = 0.45) -> list[Run]:
    """Runs of equal sequences that hold ``counts[length]`` pieces of each length, numbered from 0 within their length."""
    stock = [[length, 0, n] for length, n in sorted(counts.items()) if n]
    if stock and stock[-1][0] > capacity:
        raise ValueError(f"a piece of {stock[-1][0]} tokens doesn't fit into {capacity}")
    cut = bisect_left(stock, [int(capacity * small) + 1])
    large, stock = stock[cut:], stock[:cut]
    runs = _place_large(large, capacity, groups) if large else []
    by_room: dict[int, list[Run]] = defaultdict(list)
    rooms: list[int] = []

    def keep(run: Run) -> None:
        room = capacity - sum(length for length, _ in run[1])
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append(run)

    for run in runs:
        keep(run)
    for length, number, left in reversed(stock + large):
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                keep((left if capacity // length < 2 else -(-left // (capacity // length)), []))
                continue
            room = rooms[at]
            n, places = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            used = min(n, left)
            keep((used, [*places, (length, number)]))
            if n > used:
                keep((n - used, [(size, first + used) for size, first in places]))
            number, left = number + used, left - used
    return [run for room in sorted(by_room) for run in by_room[room] if run[1]]


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces``, all columns, with ``sequence_id`` and ``offset``: where in which sequence a piece stands.

    ``length`` is a piece's size, 1 to ``capacity``. Sequences are filled without
    gaps from offset 0. A sequence never holds more than ``capacity``.
    """
    pieces = materialize(pieces, "pieces")
    counts = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    slots, sequence = [], 0
    for n, places in plan_sequences({r["length"]: r["count"] for r in counts}, capacity):
        offset = 0
        for length, number in places:
            slots.append((int(length), int(number), int(number + n), int(sequence - number), int(offset)))
            offset += length
        sequence += n
    table = pieces.sparkSession.createDataFrame(slots, "length long, _from long, _to long, _shift long, offset long")

    # A piece's number within its length: pieces of one length are numbered in parts of about PART_TOKENS, as they may carry their tokens.
    parts = {r["length"]: 1 + r["count"] * r["length"] // PART_TOKENS for r in counts}
    widths = pieces.sparkSession.createDataFrame(list(parts.items()), "length long, _parts long")
    keyed = pieces.withColumn("_key", F.xxhash64(*pieces.columns)).join(F.broadcast(widths), "length")
    keyed = keyed.withColumn("_part", F.pmod("_key", "_parts")).drop("_parts")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("length", "_part").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_key"))
    numbered = keyed.withColumn("_n", inside).join(sizes, ["length", "_part"]).withColumn("_n", F.col("_before") + F.col("_n") - 1)
    placed = numbered.alias("p").join(F.broadcast(table).alias("s"), F.expr("p.length = s.length and p._n >= s._from and p._n < s._to"))
    return placed.select(*[F.col(f"p.`{c}`") for c in pieces.columns], (F.col("_shift") + F.col("_n")).alias("sequence_id"), "offset")
