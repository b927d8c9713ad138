"""Remove passages that an earlier document already has, down to single word windows.

A window is a run of consecutive words of one document. Every window that also
starts in a document with a smaller ``doc_id`` is removed with all the words it
covers; what remains of a long shared passage is its first copy.

The search is anchored on fixed blocks. Each document is cut into
non-overlapping blocks of ``(window + 1) // 2`` words, so that every window holds
at least one whole block of the document it lies in. The blocks are indexed, and
every rolling run of as many words, of every document, probes the index. A hit
is extended: the windows around it are compared with those of the other
documents, and adjoining repeated windows merge into maximal repeats.

* A run that several documents of one slice hold, one of them as a block, is a
  hit without being sent, so a passage that very many documents share costs one
  probe for each slice of the corpus and not one for each document.
* Probes are 32-bit numbers, so a few hits are false; the windows are compared
  by 64-bit hashes and decide.
* The texts are dealt out once, by ``doc_id``. Both steps that need them beside
  the answers read that one exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.llm.packing import PACKED, pack, unpack
from foilake.llm.words import slices, split_words, windows

#: Bytes of text handled at once, and packed values a task takes in one group.
SLICE_BYTES, GROUP_VALUES = 8_000_000, 3_000_000


def _prime(least: int) -> int:
    """The smallest prime from ``least`` on; identifiers with a fixed step spread evenly over a prime number of parts."""
    n = max(2, least)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _least_greatest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, least id, greatest id)`` for each distinct key."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return (keys[starts], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)) if len(keys) else (keys, ids, ids)


def _hits(runs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The word sequences (a number above the lowest bit) that several documents hold, one of them as a block (the lowest bit)."""
    keys, least, greatest = _least_greatest(runs >> np.uint64(1), ids)
    blocks = np.unique(runs[(runs & np.uint64(1)) == 1] >> np.uint64(1))
    return np.intersect1d(keys[least != greatest], blocks, True)


def _probe_values(hashes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The group and the 31-bit number by which a run is looked up in it."""
    return ((hashes >> np.uint64(32)) % np.uint64(groups)).astype(np.int64), hashes & np.uint64((1 << 31) - 1)


def _probe(block: int, groups: int):
    """Send every rolling run of ``block`` words to the group that holds its part of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids = part.column("doc_id").to_numpy()
                words = split_words(part.column("text"))
                at, hashes = windows(words, block)
                owner = words.owner()[at]
                group, value = _probe_values(hashes, groups)
                is_block = (at - words.first[owner]) % block == 0
                runs = (value << np.uint64(1)) | is_block
                found = np.isin(hashes >> np.uint64(1), _hits((hashes & ~np.uint64(1)) | is_block, ids[owner]))
                asking = ~found
                spread = (ids[owner[found]] % groups).astype(np.int64)
                yield pack(spread, owner[found], value[found], ids[:, None], 4, extra=group[found])
                # Two of the documents still ask, so that those of other slices learn of the hit.
                keys, first = np.unique(hashes[found] >> np.uint64(1), return_index=True)
                last = len(hashes[found]) - 1 - np.unique((hashes[found] >> np.uint64(1))[::-1], return_index=True)[1]
                runs[np.flatnonzero(found)[first]] |= np.uint64(1)
                asking[np.flatnonzero(found)[np.concatenate((first, last))]] = True
                yield pack(group[asking], owner[asking], runs[asking], ids[:, None], 4)

    return run


def _match(parts: int):
    """Return the hits of one group of the index to the parts whose documents hold them."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        names, owner, runs, _ = unpack([r for r in rows if not r["extra"]], 4)
        hit = np.isin(runs >> np.uint64(1), _hits(runs, names[owner, 0]))
        known, holder, values, group = unpack([r for r in rows if r["extra"]], 4)
        to = np.concatenate((names[owner[hit], 0], known[holder, 0])) % parts
        group = np.concatenate((np.full(hit.sum(), rows[0]["part"]), group)).astype(np.int64)
        values = np.concatenate((runs[hit] >> np.uint64(1), values))
        order = np.lexsort((values, group, to))  # three columns: a packed number would overflow for large tables
        sent = np.stack([to.astype(np.uint64), group.astype(np.uint64), values], 1)[order]
        sent = sent[np.append(True, (sent[1:] != sent[:-1]).any(axis=1))] if len(sent) else sent
        to, group, values = sent[:, 0].astype(np.int64), sent[:, 1].astype(np.int64), sent[:, 2]
        names, owner = np.unique(group, return_inverse=True)
        return pa.Table.from_batches([pack(to, owner, values, names[:, None], 4)])

    return run


def _extend(window: int, block: int, groups: int):
    """Send the windows around hits, each with the smallest and the greatest document of a slice that have it."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        names, owner, values, _ = unpack(answers.to_pylist(), 4)
        hits = np.unique((names[owner, 0].astype(np.uint64) << np.uint64(31)) | values)
        out = []
        for batch in docs.combine_chunks().to_batches():
            for part in slices(batch, "text", SLICE_BYTES):
                ids = part.column("doc_id").to_numpy()
                words = split_words(part.column("text"))
                at, hashes = windows(words, block)
                group, value = _probe_values(hashes, groups)
                hit = np.zeros(len(words.hashes) + window + 1, np.int64)
                hit[at + 1] = np.isin((group.astype(np.uint64) << np.uint64(31)) | value, hits)
                hit = np.cumsum(hit)
                at, hashes = windows(words, window)
                near = hit[at + window - block + 1] > hit[at]
                keys, least, greatest = _least_greatest(hashes[near], ids[words.owner()[at[near]]])
                several = least != greatest
                keys, holder = np.concatenate((keys, keys[several])), np.concatenate((least, greatest[several]))
                names = np.stack([holder, np.full(len(holder), docs["part"][0].as_py())], 1)
                out.append(pack((keys % np.uint64(groups)).astype(np.int64), np.arange(len(keys)), keys, names, 8))
        return pa.Table.from_batches(out, pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("owners", "counts", "values", "extra")]]))

    return run


def _settle(table: pa.Table) -> pa.Table:
    """For each window the smallest document that has it, to every part with a greater one."""
    names, owner, values, _ = unpack(table.to_pylist(), 8, 2)
    keys, smallest, _ = _least_greatest(values, names[owner, 0])
    least = smallest[np.searchsorted(keys, values)]
    later = names[owner, 0] > least
    return pa.Table.from_batches([pack(names[owner[later], 1], np.arange(later.sum()), values[later], least[later][:, None], 8)])


def _remove(window: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        names, owner, values, _ = unpack(answers.to_pylist(), 8)
        known, first, _ = _least_greatest(values, names[owner, 0])
        out: dict[str, list] = {"doc_id": [], "text": [], "n_words": [], "removed": []}
        for batch in docs.combine_chunks().to_batches():
            for part in slices(batch, "text", SLICE_BYTES):
                ids = part.column("doc_id").to_numpy()
                words = split_words(part.column("text"))
                at, hashes = windows(words, window)
                repeated = np.zeros(len(at), bool)
                if len(known):
                    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    repeated = (known[place] == hashes) & (first[place] < ids[words.owner()[at]])
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(cover, at[repeated], 1)
                np.add.at(cover, at[repeated] + window, -1)
                gone = np.cumsum(cover[:-1]) > 0
                for i, doc in enumerate(ids.tolist()):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    mine = gone[a:b]
                    cuts = np.flatnonzero(np.diff(mine, prepend=False, append=False)).reshape(-1, 2)
                    kept = words.data[words.starts[a] : words.ends[b - 1]].tobytes().split() if b > a else []
                    for start, end in cuts[::-1].tolist():
                        del kept[start:end]
                    out["doc_id"].append(doc)
                    out["text"].append(b" ".join(kept))
                    out["n_words"].append(b - a)
                    out["removed"].append([{"start": start, "end": end} for start, end in cuts.tolist()])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table(
            {"doc_id": pa.array(out["doc_id"], pa.int64()), "text": pa.array(out["text"], pa.binary()).cast(pa.string()), "n_words": pa.array(out["n_words"], pa.int64()), "removed": pa.array(out["removed"], pa.list_(span))}
        )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, text, n_words, removed`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``text`` has the words that stay, joined by single spaces, ``n_words`` counts
    the words before, and ``removed`` lists the maximal removed ranges of word
    positions (end exclusive). Words are runs of characters other than ASCII
    white space, compared as they are. A null text has no words. Rows that
    repeat a ``doc_id`` don't remove each other's words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, parts = 1 + size // (5 * GROUP_VALUES), _prime(1 + size // SLICE_BYTES)
    block = (window + 1) // 2
    dealt = docs.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int"))

    probes = docs.mapInArrow(_probe(block, groups), PACKED)
    hits = probes.groupBy("part").applyInArrow(_match(parts), PACKED)
    around = dealt.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(_extend(window, block, groups), PACKED)
    repeats = around.groupBy("part").applyInArrow(_settle, PACKED)
    return dealt.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(_remove(window), "doc_id long, text string, n_words long, removed array<struct<start:long,end:long>>")
