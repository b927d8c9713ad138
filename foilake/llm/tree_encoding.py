"""Token ids of whole texts by tree concatenation, and texts of token ids.

A long text is cut into halves, their halves and so on, wherever the cuts fall.
The pieces are encoded by many tasks at once and joined upward. At a join the
ends of both sides are wrong: a word may go on across it. A window around the
join is encoded anew and grows until it agrees with both sides: on either side a
token of the same characters and id as in the window, from which on the side's
own tokens, up to the join, are those of its end encoded alone.

One such token is enough. Byte-pair encoding is decided between neighbours: a
sequence of tokens is the encoding of its text if every two neighbours are that
of theirs. If nothing agrees, the window grows to both sides as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.llm.tokens import WordTokenizer
from foilake.llm.words import slices

#: Characters of a piece, at most, and of the first window on each side of a join (more than any special token has).
PIECE_CHARS, WINDOW_CHARS = 32_768, 48
SLICE_BYTES = 1_000_000
_IDS = "doc_id long, n_tokens long, ids binary"

@lru_cache(maxsize=1)
def _tokenizer(description: str) -> WordTokenizer:
    """One for each worker, as it takes longer to load than most texts to encode."""
    return WordTokenizer(description)


def halves(length: int, most: int) -> list[int]:
    """Where a text of ``length`` characters is cut so that all pieces, as many as a power of two, have at most ``most``."""
    pieces = 1
    while -(-length // pieces) > most:
        pieces *= 2
    return [length * i // pieces for i in range(pieces + 1)]


def _clear(spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which tokens share no character with a neighbour; a character of several bytes may be several tokens."""
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    out = starts < ends
    out[1:] &= starts[1:] >= ends[:-1]
    out[:-1] &= starts[1:] >= ends[:-1]
    return out


def _agreeing(side, window, ids: np.ndarray, shift: int, last: bool) -> tuple[int, int] | None:
    """``(tokens of ids, tokens of the window)`` to the right (``last``) or left of a common token, itself included.

    ``side`` encodes the part of the window on one side of the join, ``ids`` are
    that whole side's own, and ``shift`` is where the part starts in the window.
    """
    own = np.array(side.ids, np.uint32)
    n = min(len(own), len(ids))
    same = own[len(own) - n :] == ids[len(ids) - n :] if last else own[:n] == ids[:n]
    differ = np.flatnonzero(~same)
    trusted = range(len(own) - n + (differ[-1] + 1 if len(differ) else 0), len(own)) if last else range(differ[0] if len(differ) else n)
    clear, place = _clear(side.offsets), {(*o, i): k for k, (o, i, c) in enumerate(zip(window.offsets, window.ids, _clear(window.offsets), strict=True)) if c}
    for k in trusted if last else reversed(trusted):
        start, end = side.offsets[k]
        if clear[k] and (at := place.get((start + shift, end + shift, side.ids[k]))) is not None:
            return (len(own) - k, len(window.ids) - at) if last else (k + 1, at + 1)
    return None


def join(full, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of ``text[start:end]`` from those of its parts before and after ``cut``; ``full`` is the tokenizer."""
    size = WINDOW_CHARS
    while True:
        a, b = max(start, cut - size), min(end, cut + size)
        before, after, window = full.encode_batch([text[a:cut], text[cut:b], text[a:b]], add_special_tokens=False)
        ids = np.array(window.ids, np.uint32)
        # A side that the window holds as a whole needs no agreement.
        head = (len(left), len(ids)) if a == start else _agreeing(before, window, left, 0, True)
        tail = (len(right), len(ids)) if b == end else _agreeing(after, window, right, cut - a, False)
        if head and tail and head[1] + tail[1] >= len(ids):
            return np.concatenate((left[: len(left) - head[0]], ids[len(ids) - head[1] : tail[1]], right[tail[0] :]))
        size *= 4


def join_pieces(full, text: str, cuts: Sequence[int], pieces: Sequence[np.ndarray]) -> np.ndarray:
    """The ids of ``text`` from those of its pieces, neighbours first."""
    cuts, pieces = list(cuts), list(pieces)
    while len(pieces) > 1:
        pieces = [join(full, text, cuts[i], cuts[i + 1], cuts[i + 2], pieces[i], pieces[i + 1]) for i in range(0, len(pieces), 2)]
        cuts = cuts[::2]
    return pieces[0]


def _cut(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text in zip(*(batch.column(c) for c in ("doc_id", "row", "text")), strict=True):
                whole = text.as_py()
                cuts = halves(len(whole), most)
                pieces = [whole[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([x] * len(pieces), pa.int64()) for x in (doc.as_py(), row.as_py())] + [pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.string())], names=["doc_id", "row", "piece", "text"])

    return run


def _encode(description: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(description)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, bounds = tokenizer.encode(part.column("text"))
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer((4 * bounds).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                columns = [*part.columns, pa.array(np.diff(bounds)), packed.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "n_tokens", "ids"]).drop_columns([] if "piece" in part.schema.names else ["text"])

    return run


def _join_rows(description: str):
    def run(table: pa.Table) -> pa.Table:
        full = _tokenizer(description).full
        table = table.sort_by("piece")
        texts = table["text"].to_pylist()
        cuts = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).tolist()
        ids = join_pieces(full, "".join(texts), cuts, [np.frombuffer(i.as_py(), "<u4") for i in table["ids"]])
        return pa.table({"doc_id": table["doc_id"][:1], "n_tokens": [len(ids)], "ids": [ids.astype("<u4").tobytes()]})

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id, n_tokens, ids`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``ids`` holds 32-bit little-endian numbers, those that the tokenizer gives for
    the whole text without adding special tokens. Texts of more than
    ``piece_chars`` characters are cut and their pieces spread over all tasks; a
    text's pieces meet again in one. A null text is empty. Rows that repeat a
    ``doc_id`` each get a row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.char_length("text") > piece_chars
    short = rows.where(~long).mapInArrow(_encode(description), _IDS)
    pieces = rows.where(long).select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(_cut(piece_chars), "doc_id long, row long, piece int, text string")
    encoded = pieces.repartition("row", "piece").mapInArrow(_encode(description), "doc_id long, row long, piece int, text string, n_tokens long, ids binary")
    return short.union(encoded.groupBy("row").applyInArrow(_join_rows(description), _IDS))


def _decode(description: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = _tokenizer(description).full
        for batch in batches:
            for part in slices(batch, "ids", SLICE_BYTES):
                texts = full.decode_batch([np.frombuffer(i.as_py(), "<u4").tolist() for i in part.column("ids")], skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return run


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``n_tokens``, ``ids``) with the ``text`` that the tokenizer gives for the ids, special tokens included."""
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(_decode(description), f"{_IDS}, text string")
