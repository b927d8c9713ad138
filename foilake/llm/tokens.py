"""Token ids of whole texts, with each distinct word encoded once.

For tokenizers that lower-case, drop white space and encode runs of letters,
single digits and runs of other characters by themselves: the ids of a text are
those of its runs. Words with an apostrophe, a ``<`` (as in special tokens) or
letters beyond Latin-1 are left whole to the tokenizer, which knows their rules.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.llm.packing import join_ranges
from foilake.llm.words import LOWER, hash_ranges, slices, split_words

SLICE_BYTES, KNOWN_RUNS = 1_500_000, 400_000
#: Runs encoded at once; the tokenizer returns many times their size.
ENCODED_RUNS = 4_000
_SPACE, _LETTER, _DIGIT, _OTHER, _WHOLE = range(5)
_KIND = np.full(256, _WHOLE, np.uint8)
_KIND[:128] = _OTHER
_KIND[[32, *range(9, 14)]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[*range(32), 39, 60, 127]] = _WHOLE
_KIND[[32, *range(9, 14)]] = _SPACE


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, whole, first)``: runs as ranges of the lower-cased bytes, which of them are whole words, and each text's first."""
    words = split_words(texts, hashed=False)
    data = words.data
    kind = _KIND[data]
    # Two-byte letters: C3 and what follows, but for the signs of multiplication and division.
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] != 0x97) & (data[second] != 0xB7)]
    kind[second] = kind[second - 1] = _LETTER
    odd = np.zeros(len(kind) + 1, np.int32)
    np.cumsum(kind == _WHOLE, out=odd[1:])
    whole = odd[words.ends] > odd[words.starts]
    kept = join_ranges(words.starts[whole], words.ends[whole])
    lower = LOWER[data]
    capital = second[data[second] < 0x9F]
    lower[capital] += 32
    lower[kept], kind[kept] = data[kept], _WHOLE
    opens = np.zeros(len(data) + 1, bool)
    opens[1:-1] = ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) & (kind[1:] != _SPACE)
    opens[kept] = False
    opens[words.starts] = True
    starts = np.flatnonzero(opens)
    word = np.searchsorted(words.starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[word]) if len(starts) else starts
    first = np.searchsorted(starts, np.append(words.starts, len(data) + 1)[words.first])
    return lower, starts, ends, whole[word], first


class WordTokenizer:
    """Encodes batches of texts and remembers about ``KNOWN_RUNS`` runs."""

    def __init__(self, description: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.full, self.plain = Tokenizer.from_str(description), Tokenizer.from_str(description)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # known runs in order, and their places in ``ends``
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[str], whole: np.ndarray) -> None:
        order, ids, sizes = [], [self.ids], []
        for tokenizer, kind in ((self.plain, False), (self.full, True)):
            chosen = np.flatnonzero(whole == kind)
            order.append(chosen)
            for k in range(0, len(chosen), ENCODED_RUNS):
                lists = [f.ids for f in tokenizer.encode_batch_fast([texts[i] for i in chosen[k : k + ENCODED_RUNS]], add_special_tokens=False)]
                ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
                sizes.extend(map(len, lists))
        self.ids, self.ends = np.concatenate(ids), np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)))
        hashes, place = hashes[np.concatenate(order)], len(self.place) + np.arange(len(hashes))
        rank = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[rank])
        self.hashes, self.place = np.insert(self.hashes, at, hashes[rank]), np.insert(self.place, at, place[rank])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text ``i`` has the ids from ``bounds[i]`` to ``bounds[i + 1]``; a null text has none."""
        data, starts, ends, whole, first = _runs(texts)
        if len(self.place) > KNOWN_RUNS:
            self._forget()
        coded = pa.array(hash_ranges(data, starts, ends) ^ whole.astype(np.uint64)).dictionary_encode()
        run, known = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        example = np.zeros(len(known), np.int64)
        example[run] = np.arange(len(run))
        new = np.flatnonzero(np.searchsorted(self.hashes, known) == np.searchsorted(self.hashes, known, side="right"))
        if len(new):
            at = example[new]
            found = [data[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            self._learn(known[new], found, whole[at])
        at = self.place[np.searchsorted(self.hashes, known)][run]
        ids = self.ids[join_ranges(self.ends[at], self.ends[at + 1])]
        sizes = np.concatenate(([0], np.cumsum(self.ends[at + 1] - self.ends[at])))
        return ids, sizes[first]


def _cut(description: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(description)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = tokenizer.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                pieces = -(-np.diff(bounds) // capacity)
                owner = np.repeat(np.arange(part.num_rows), pieces)
                piece = join_ranges(np.zeros(part.num_rows, np.int64), pieces)
                starts = piece * capacity
                ends = np.minimum(starts + capacity, np.diff(bounds)[owner])
                cuts = np.append(bounds[owner] + starts, bounds[-1]) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(cuts.astype(np.int64).tobytes()), pa.py_buffer(ids.tobytes())]).cast(pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A document's ids are those of its text and then ``end_id``. It is one piece
    unless it has more than ``capacity`` ids; then each piece but the last has
    exactly so many. ``start`` counts the document's ids before the piece, and
    ``ids`` holds 32-bit little-endian numbers. A null text is empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(description, capacity, end_id), schema)
