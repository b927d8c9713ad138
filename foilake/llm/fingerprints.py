"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of every ``window`` consecutive
hashes the smallest is kept, the rightmost one of equals. Whatever stands in two
texts with at least ``gram + window - 1`` characters leaves a common hash in both
fingerprints, and a hash's position tells where. Characters are code points,
taken as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.llm.words import mix

#: Characters handled at once.
SLICE_CHARS = 1_000_000
_FACTOR = 0x9E3779B97F4A7C15


def _windowed(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every ``size`` consecutive values, by doubling; ``join(left, right, step)`` joins two neighbours."""
    out, done, have, power = None, 0, values, 1
    while True:
        if size & power:
            out = have if out is None else join(out[: len(out) - power], have[done : done + len(out) - power], power)
            done += power
        if done == size:
            return out
        have = join(have[:-power], have[power:], power)
        power *= 2


def winnow(texts: Sequence[str], gram: int = 16, window: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, positions, bounds)``: text ``i`` has the 32-bit hashes from ``bounds[i]`` to ``bounds[i + 1]``, in text order.

    A text shorter than ``gram`` has one hash, of all of it; an empty one has none.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    padded = "".join(texts) + "\0" * (gram + window)
    points = mix(np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1))
    first = np.concatenate(([0], np.cumsum(lengths)))
    hashes = mix(_windowed(points, gram, lambda a, b, n: a * np.uint64(pow(_FACTOR, n, 1 << 64)) + b))
    for i in np.flatnonzero((lengths > 0) & (lengths < gram)):
        hashes[first[i]] = np.bitwise_xor.reduce(mix(points[first[i] : first[i + 1]] + np.arange(lengths[i], dtype=np.uint64)))
    # High half: the hash; low half: larger for smaller positions, so that the smallest value is the rightmost smallest hash.
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))
    least = _windowed(keys, window, lambda a, b, n: np.minimum(a, b))
    grams = np.where(lengths > 0, np.maximum(1, lengths - gram + 1), 0)
    few = np.flatnonzero((grams > 0) & (grams < window))
    for i in few:
        least[first[i]] = keys[first[i] : first[i] + grams[i]].min()
    starts = np.where(grams > 0, np.maximum(1, grams - window + 1), 0)
    owner = np.repeat(np.arange(len(texts)), starts)
    chosen = least[np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts) + first[owner]]
    fresh = np.ones(len(chosen), bool)
    fresh[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
    chosen, owner = chosen[fresh], owner[fresh]
    positions = (last - (chosen & last)).astype(np.int64) - first[owner]
    return (chosen >> np.uint64(32)).astype(np.uint32), positions, np.searchsorted(owner, np.arange(len(texts) + 1))


def _fingerprint(columns: dict[str, str], keep: list[str], gram: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(np.array([len(t or "") for t in batch.column(c).to_pylist()]) for c in columns.values()) if batch.num_rows else np.zeros(0)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_CHARS, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
                part = batch.slice(a, b - a)
                out = [part.column(c) for c in keep]
                for column in columns.values():
                    hashes, positions, bounds = winnow([t or "" for t in part.column(column).to_pylist()], gram, window)
                    out += [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v.astype(np.int32))) for v in (hashes.view(np.int32), positions)]
                yield pa.RecordBatch.from_arrays(out, names=[*keep, *[f"{c}_{what}" for c in columns for what in ("hashes", "positions")]])

    return run


def fingerprint_texts(df: DataFrame, keep: Sequence[str], columns: dict[str, str], gram: int = 16, window: int = 32) -> DataFrame:
    """The ``keep`` columns of each row and, for each ``name: text column``, ``name_hashes`` and ``name_positions`` (``array<int>``).

    Null and empty texts have no hashes. Equal texts have equal fingerprints.
    """
    kept = df.select(*keep)
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema], *[f"`{c}_{w}` array<int>" for c in columns for w in ("hashes", "positions")]])
    return df.select(*keep, *dict.fromkeys(c for c in columns.values() if c not in keep)).mapInArrow(_fingerprint(columns, list(keep), gram, window), schema)


def likeness(a: Column, b: Column) -> Column:
    """Twice the common distinct hashes over those of both fingerprints: 0 to 1. Two empty fingerprints are alike."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def fingerprint_text(hashes: Column) -> Column:
    """The hashes in text order as eight hex digits each."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))
