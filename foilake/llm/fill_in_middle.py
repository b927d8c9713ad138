"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and written with the
middle last. Places lie between units (words and single other characters), never
inside a word. All texts of a batch are handled together: their units form one
list array, each unit gets its ordinal and so its role, and the units of each
role are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.llm.words import slices

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
UNIT = r"[A-Za-z]+|[^A-Za-z]"
SLICE_BYTES = 2_000_000
_CUT = b"\xff"  # no UTF-8 text holds this byte
_NOTHING = pa.scalar(b"", pa.large_binary())


def split_units(texts: pa.Array, unit: str = UNIT) -> pa.LargeListArray:
    """The units of each text, and one empty unit after them. ``unit`` matches everywhere in a text."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_string()), pattern=f"({unit})", replacement=b"\\1" + _CUT)
    return pc.split_pattern(marked.cast(pa.large_binary()), pattern=_CUT)


def _remainder(draw: pa.Array, n: pa.Array) -> pa.Array:
    return pc.subtract(draw, pc.multiply(pc.divide(draw, n), n))


def _join(units: pa.Array, chosen: pa.Array, counts: pa.Array) -> pa.Array:
    """The chosen units, joined to one value for each row; ``counts`` says how many of them a row has."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts)])
    return pc.binary_join(pa.ListArray.from_arrays(offsets.cast(pa.int32()), pc.filter(units, chosen)), _NOTHING)


def _rearrange(marks: Sequence[str], unit: str):
    def part(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = pc.fill_null(batch.column("text"), "")
        lists = split_units(text, unit)
        n = pc.subtract(pc.list_value_length(lists), 1).cast(pa.int64())
        places = pc.add(n, 1)
        one, two = (_remainder(batch.column(c), places) for c in ("cut_1", "cut_2"))
        first, second = pc.min_element_wise(one, two), pc.max_element_wise(one, two)

        units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).cast(pa.int64())
        ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets.cast(pa.int64()), parent))
        before, after = pc.less(ordinal, pc.take(first, parent)), pc.greater_equal(ordinal, pc.take(second, parent))
        prefix = _join(units, before, first)
        middle = _join(units, pc.invert(pc.or_(before, after)), pc.subtract(second, first))
        suffix = _join(units, after, pc.subtract(places, second))

        marked = pc.equal(text, "")
        for mark in marks:
            marked = pc.or_(marked, pc.match_substring(text, mark))
        form = pc.if_else(marked, "plain", batch.column("form"))
        p, s, m = (pa.scalar(mark.encode(), pa.large_binary()) for mark in marks)
        kinds = [pc.equal(form, "psm"), pc.equal(form, "spm")]
        out = pc.case_when(
            pc.make_struct(*kinds),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, _NOTHING),
            pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, _NOTHING),
            text.cast(pa.large_string()).cast(pa.large_binary()),
        )
        moved = pc.or_(*kinds)
        chars = [pc.if_else(moved, pc.utf8_length(piece.cast(pa.large_string())).cast(pa.int64()), None) for piece in (prefix, middle)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), out.cast(pa.large_string()).cast(pa.string()), form, n, *chars], names=["doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text", SLICE_BYTES):
                yield part(some)

    return run


def fill_in_middle(docs: DataFrame, rearranged: int = 90, suffix_first: int = 20, seed: int = 1, marks: Sequence[str] = MARKS, unit: str = UNIT) -> DataFrame:
    """``doc_id, text, form, n_units, prefix_chars, middle_chars`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``rearranged`` percent of the texts get the form ``psm`` (prefix, suffix,
    middle) or, ``suffix_first`` percent of those, ``spm`` (suffix, prefix,
    middle), each piece after its mark. The others are ``plain``, as they were,
    with null lengths, and so are texts that are empty, null (taken as empty) or
    hold one of the ``marks``. Draws depend on ``seed`` and ``doc_id`` alone, so
    rows that repeat a ``doc_id`` are drawn alike; a null one counts as "".
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    form = F.when(draws[2] % 100 >= rearranged, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select(F.col("doc_id").cast("long"), "text", digest.alias("_digest"))
    drawn = drawn.select("doc_id", "text", draws[0].alias("cut_1"), draws[1].alias("cut_2"), form.alias("form"))
    return drawn.mapInArrow(_rearrange(marks, unit), "doc_id long, text string, form string, n_units long, prefix_chars long, middle_chars long")


def restore(text: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    pieces = F.split(text, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(text)
