"""Rows that carry many values at once between tasks.

Comparing every word window of a corpus means sending one small value for each
of them. A Spark row apiece would cost several times the value itself, so a
task sends one row per destination group: the owners (documents or classes),
how many values each has, and the values as fixed-width integers. Spark deals
the rows out by their ``part`` column and hands each group to one call.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKED = "part int, owners binary, counts binary, values binary, extra binary"


def shrink(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value."""
    wide = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(wide[:, :width]).tobytes()


def widen(data: bytes, width: int) -> np.ndarray:
    narrow = np.frombuffer(data, np.uint8).reshape(-1, width)
    out = np.zeros((len(narrow), 8), np.uint8)
    out[:, :width] = narrow
    return out.reshape(-1).view("<u8")


def join_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``[start, end)``, one range after the other."""
    sizes = ends - starts
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(sizes) else starts, sizes)
    return np.arange(int(sizes.sum())) + shift


def pack(part: np.ndarray, owner: np.ndarray, values: np.ndarray, names: np.ndarray, width: int, extra: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each ``part``. ``owner`` indexes the rows of ``names``, whose 64-bit columns travel; ``extra`` is a 32-bit number for each value."""
    order = np.argsort(part, kind="stable")
    part, owner, values = part[order], owner[order], values[order]
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    rows: dict[str, list] = {"part": [], "owners": [], "counts": [], "values": [], "extra": []}
    for a, b in pairwise(cuts):
        runs = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
        rows["part"].append(int(part[a]))
        rows["owners"].append(np.ascontiguousarray(names[owner[a:b][runs]]).tobytes())
        rows["counts"].append(np.diff(runs, append=b - a).astype("<u4").tobytes())
        rows["values"].append(shrink(values[a:b], width))
        rows["extra"].append(b"" if extra is None else extra[order[a:b]].astype("<u4").tobytes())
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], names=list(rows))


def unpack(rows: Sequence[dict], width: int, columns: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(names, owner, values, extra)`` of all rows together; ``names`` has ``columns`` columns and may repeat an owner."""

    def read(field: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(r[field] for r in rows), kind)

    names = read("owners", "<i8").reshape(-1, columns)
    owner = np.repeat(np.arange(len(names)), read("counts", "<u4"))
    return names, owner, widen(b"".join(r["values"] for r in rows), width), read("extra", "<u4")
