"""Word hashes of whole texts, a batch at a time, computed on the texts' UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Words and word windows are compared by
64-bit hashes in which every bit depends on all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range, taken eight at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))  # the eight bytes from each position on
    out = mix((ends - starts).astype(np.uint64))
    open_, at = np.arange(len(starts)), starts
    while len(open_):
        left = ends[open_] - at
        out[open_] = mix(out[open_] ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)])) + _BASE
        more = left > 8
        open_, at = open_[more], at[more] + 8
    return out


@dataclass
class Words:
    """The words of a batch of texts: their hashes, byte ranges in ``data``, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) and their boundaries; a null one has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, lower: bool = False, hashed: bool = True) -> Words:
    """Words of every text; ``lower`` lower-cases A-Z first. Without ``hashed``, only their places."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cut = bounds[:-1]  # a text's first byte opens a word even when the text before it ends in one
    opens[cut] = inside[cut]
    starts = np.flatnonzero(opens)
    closes = ~inside
    closes[bounds] = True
    closing = np.flatnonzero(closes)
    ends = closing[np.searchsorted(closing, starts, side="right")]
    return Words(data, hash_ranges(data, starts, ends) if hashed else np.zeros(0, np.uint64), starts, ends, np.searchsorted(starts, bounds))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, hashes)`` of every run of ``n`` consecutive words that lies in one text."""
    count = max(0, len(words.hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out = out * _BASE + words.hashes[j : j + count]
    last = np.repeat(words.first[1:], words.counts())[:count]
    at = np.flatnonzero(np.arange(count) + n <= last)
    return at, mix(out[at])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of at most 65,536 texts and about ``max_bytes`` (one longer text is a part of its own).

    First, memory of earlier batches goes back to the system: a Python worker
    outlives its tasks, and Arrow would keep it for as long.
    """
    pa.default_memory_pool().release_unused()
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, min(at + 65_536, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1))
        yield batch.slice(at, stop - at)
        at = stop
