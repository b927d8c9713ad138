"""The prefix trie of conversations: which openings many of them share, and what storing those once would save.

A node is a distinct sequence of first turns. Conversations are ordered by their
turns, so that those below a node stand together, and dealt out in ranges:

1. In a range, turns are numbered and laid out as a matrix with a row for each
   conversation, padded with zeros. Rows are sorted; a change in a column or in
   any before it starts a node, and each depth is aggregated at once. Columns are
   taken ``WIDTH`` at a time, with the rows that still have turns, so a long
   conversation doesn't widen the matrix of the others.
2. Nodes at the edges of a range may go on in the next one. Their numbers of all
   ranges are put together first. Then each range sums up its subtrees, where a
   node of several ranges counts in the first of them only, and the partial sums
   of those nodes are added.

A very common conversation or opening is spread over as many ranges as its
conversations fill. A single conversation is one row of 20 bytes for each turn.
Turns are compared by two 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.llm.words import mix
from foilake.sources.versions import materialize

#: Turns of each conversation that are compared at once, and by which ranges are cut; turns and conversations in a range.
WIDTH, RANGE_ROWS = 16, 300_000
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_OPEN = "shard int, key_a long, key_b long, conv_id long, n_convs long, has_child boolean"
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


@dataclass
class Trie:
    """Nodes by depth, the root first, each with the number of its parent; ``ends`` has the node of each conversation's last turn."""

    depth: np.ndarray
    parent: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    chars: np.ndarray  # of the node's last text
    open: np.ndarray  # may go on in another range
    keys: np.ndarray  # two hashes of the node's turns
    ends: np.ndarray


def _number(turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(numbers, distinct)``: each turn's place among the distinct ones, from 1 on."""
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (turns[order[1:]] != turns[order[:-1]]).any(axis=1)
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.cumsum(fresh)
    return numbers, turns[order[fresh]]


def build_trie(convs: np.ndarray, bounds: np.ndarray, turns: np.ndarray, chars: np.ndarray) -> Trie:
    """The trie of one range; conversation ``i`` has the turns (two hashes each) from ``bounds[i]`` to ``bounds[i + 1]``."""
    numbers, distinct = _number(turns)
    lengths = np.diff(bounds)
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), convs.min(keepdims=True), np.array([len(convs)]), np.zeros(1, np.int64), np.ones(1, bool), np.zeros((1, 2), np.uint64))]
    node, known, depth = np.zeros(len(convs), np.int64), 1, 0  # of each conversation, the node reached
    rows = np.flatnonzero(lengths)
    while len(rows):
        at = bounds[rows, None] + depth + np.arange(WIDTH)
        matrix = np.where(at < bounds[rows + 1, None], numbers[np.minimum(at, len(numbers) - 1)], 0)
        order = np.lexsort((convs[rows], *matrix.T[::-1], node[rows]))
        rows, matrix = rows[order], matrix[order]
        starts = np.ones(matrix.shape, bool)
        starts[1:] = matrix[1:] != matrix[:-1]
        starts[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
        np.logical_or.accumulate(starts, axis=1, out=starts)
        for column in range(WIDTH):
            runs = np.flatnonzero(starts[:, column])
            live = matrix[runs, column] > 0  # the others are conversations that have ended
            if not live.any():
                break
            heads = runs[live]
            parent = node[rows[heads]]
            above = parent - (known - len(levels[-1][0]))  # its place in the level before
            turn = bounds[rows[heads]] + depth + column
            levels.append(
                (
                    np.full(len(heads), depth + column + 1),
                    parent,
                    np.minimum.reduceat(convs[rows], runs)[live],
                    np.diff(runs, append=len(rows))[live],
                    chars[turn],
                    levels[-1][5][above] if depth else (heads == 0) | (heads == runs[-1]),
                    mix(levels[-1][6][above] * _FACTORS + distinct[numbers[turn] - 1].view(np.uint64)),
                )
            )
            reached = np.where(live, known + np.cumsum(live) - 1, -1)[np.cumsum(starts[:, column]) - 1]
            node[rows] = np.where(reached < 0, node[rows], reached)
            known += len(heads)
        depth += WIDTH
        rows = rows[lengths[rows] > depth]
    return Trie(*map(np.concatenate, zip(*levels, strict=True)), node)


def _trie_of(table: pa.Table) -> tuple[np.ndarray, Trie]:
    convs = table["conv_id"].to_numpy()
    lists = table["turns"].combine_chunks()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    a, b, chars = (pc.struct_field(lists.flatten(), name).to_numpy(zero_copy_only=False) for name in ("a", "b", "chars"))
    return convs, build_trie(convs, bounds - bounds[0], np.stack([a, b], 1), chars.astype(np.int64))


def _open_nodes(table: pa.Table) -> pa.Table:
    _, trie = _trie_of(table)
    at = np.flatnonzero(trie.open)
    has_child = np.bincount(trie.parent[1:], minlength=len(trie.parent)) > 0
    keys = trie.keys[at].view(np.int64)
    return pa.table({"shard": np.full(len(at), table["shard"][0].as_py(), np.int32), "key_a": keys[:, 0], "key_b": keys[:, 1], "conv_id": trie.conv_id[at], "n_convs": trie.n_convs[at], "has_child": has_child[at]})


def _sum_up(table: pa.Table, known: pa.Table) -> pa.Table:
    """All nodes of a range. ``known`` has the numbers of its open nodes over all ranges; their sums are the range's share."""
    convs, trie = _trie_of(table)
    total = len(trie.parent)
    counted = np.ones(total, np.int64)
    has_child = np.bincount(trie.parent[1:], minlength=total) > 0
    at = np.flatnonzero(trie.open)
    at = at[np.lexsort(trie.keys[at].view(np.int64).T)]
    known = known.take(np.lexsort((known["key_a"].to_numpy(), known["key_b"].to_numpy())))
    trie.conv_id[at], trie.n_convs[at] = known["conv_id"].to_numpy(), known["n_convs"].to_numpy()
    counted[at], has_child[at] = known["counts_here"].to_numpy(), known["has_child"].to_numpy()

    leaves, saved = counted * ~has_child, counted * (trie.n_convs - 1) * trie.chars
    cuts = np.flatnonzero(np.diff(trie.depth, append=-1)) + 1
    for start, end in zip(cuts[-2::-1], cuts[:0:-1], strict=True):  # the deepest level first
        for sums in (leaves, saved):
            np.add.at(sums, trie.parent[start:end], sums[start:end])
    children = np.zeros(total, np.int64)
    np.add.at(children, trie.parent[1:], counted[1:])

    order = np.lexsort((convs, trie.ends))
    offsets = np.searchsorted(trie.ends[order], np.arange(total + 1)).astype(np.int32)
    ends = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pa.array(convs[order]).cast(pa.string())), ",")
    keys = trie.keys.view(np.int64)
    parent_id = pa.array(trie.conv_id[trie.parent], mask=trie.depth == 0)
    columns = [trie.conv_id, trie.depth, parent_id, trie.n_convs, children, leaves, saved, ends, trie.open, np.full(total, table["shard"][0].as_py(), np.int32), keys[:, 0], keys[:, 1]]
    return pa.table(columns, names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "open", "shard", "key_a", "key_b"])


def _add_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each open node from the rows of its ranges, which come one after the other; the digest is carried along."""
    node: dict = {}
    digest, any_end = hashlib.sha256(), False

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], pa.schema([*[(c.split()[0], pa.int64()) for c in _NODE.split(", ")], ("ends_sha256", pa.string())]))

    for batch in batches:
        for row in batch.to_pylist():
            if node and (node["key_a"], node["key_b"]) == (row["key_a"], row["key_b"]):
                for sums in ("n_children", "n_leaves", "saved_tokens"):
                    node[sums] += row[sums]
            else:
                if node:
                    yield done()
                node, digest, any_end = row, hashlib.sha256(), False
            if row["ends"]:
                digest.update((("," if any_end else "") + row["ends"]).encode())
                any_end = True
    if node:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (``conv_id, turn, role, text``; other columns are ignored).

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number
    of turns, ``parent_conv_id`` that of the sequence without its last turn,
    ``n_convs`` how many conversations start so, and ``n_children`` how many
    sequences go on from there. Over the node and all below it, ``n_leaves``
    counts those that don't go on, and ``saved_tokens`` the characters of last
    texts that needn't be stored again. ``ends_sha256`` is the digest of the
    conversations with exactly these turns, ascending and joined by commas.

    Turns are ordered by ``turn``, null first; equal ones, repeated rows too, all
    count and stand in an order that depends on their content alone. A null role
    or text is empty. ``conversations`` (``conv_id``) names those that may have no
    turns. Rows without a ``conv_id`` belong to none. Without conversations there
    is no node.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.char_length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["chars"].alias("chars")))
    whole = materialize(rows.where("conv_id is not null").groupBy("conv_id").agg(listed.alias("turns")), "conversations")

    size = whole.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    opening = F.transform(F.slice("turns", 1, WIDTH), lambda t: F.struct(t["a"], t["b"]))
    ranged = whole.repartitionByRange(1 + size // RANGE_ROWS, opening, "conv_id").withColumn("shard", F.spark_partition_id())
    ranges = materialize(ranged, "conversation-ranges").groupBy("shard")

    edges = ranges.applyInArrow(_open_nodes, _OPEN)
    shared = edges.groupBy("key_a", "key_b").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("has_child").alias("has_child"), F.min("shard").alias("first"))
    known = edges.select("shard", "key_a", "key_b").join(shared, ["key_a", "key_b"]).withColumn("counts_here", (F.col("shard") == F.col("first")).cast("long"))
    nodes = materialize(ranges.cogroup(known.groupBy("shard")).applyInArrow(_sum_up, f"{_NODE}, ends string, open boolean, shard int, key_a long, key_b long"), "trie-nodes")

    inner = nodes.where("not open").withColumn("ends_sha256", F.sha2(F.col("ends").cast("binary"), 256))
    outer = nodes.where("open").repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "shard").mapInArrow(_add_shares, f"{_NODE}, ends_sha256 string")
    return inner.select(*outer.columns).union(outer)
