"""Groups of near-duplicate documents: an exact Jaccard join on the sets of their word shingles.

Two documents link when their sets' intersection holds at least a given
percentage of their union; a group is what links connect. The join finds every
link between different sets without comparing all pairs:

1. Equal sets form one class and go on as one set.
2. Every shingle is counted. One that only a single class holds can't be shared,
   so from here on a set is its size and its shared shingles.
3. A set's shingles are ordered from rare to frequent. Two sets that link must
   share one of the first few (their prefix), most of which are unshared: only a
   small part of the classes keep a shared shingle there. What those prefixes
   connect forms blocks, and each block is joined by one task.
4. Inside a block an index list holds a shingle's sets by position in size order,
   so a probe skips straight to the positions whose sizes can link. A set much
   like the one probed before derives its overlaps from that set's overlaps:
   only the lists of the shingles in which the two differ are read.

Shingles are compared by 48-bit and sets by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.llm.components import components
from foilake.llm.packing import PACKED, join_ranges, pack, unpack
from foilake.llm.words import mix, slices, split_words, windows
from foilake.sources.versions import materialize

#: Bytes of text handled at once, packed values a task takes in one group, and shingles of one comparing task.
SLICE_BYTES, GROUP_VALUES, CELL_VALUES = 6_000_000, 2_000_000, 2_000_000
#: Bytes of text split into words at once.
SPLIT_BYTES = 500_000
#: Shingles in at least this share of a slice's documents may be hot; this many of the hottest are listed.
HOT_SHARE, HOT_MOST = 0.01, 50_000
_LOW = np.uint64((1 << 48) - 1)


def _shingle_keys(texts: pa.Array, n: int) -> np.ndarray:
    """The distinct shingles of each text, ordered: the text's number in the high 16 bits, the shingle in the low 48."""
    words = split_words(texts, lower=True)
    at, hashes = windows(words, n)
    keys = [(words.owner()[at].astype(np.uint64) << np.uint64(48)) | (hashes & _LOW)]
    for m in range(1, n):
        short = np.flatnonzero(words.counts() == m)
        value = np.full(len(short), m, np.uint64)
        for j in range(m):
            value = mix(value + words.hashes[words.first[short] + j])
        keys.append((short.astype(np.uint64) << np.uint64(48)) | (value & _LOW))
    flat = np.sort(np.concatenate(keys))
    return flat[np.diff(flat, prepend=~flat[:1]) != 0]


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, shingle)`` of each text's distinct ``n``-word shingles, ordered by both.

    Words are split after lower-casing A-Z. A text with fewer than ``n`` words
    has one shingle, its whole word sequence; one without words has none.
    Splitting takes many times a text's memory, so it takes a few texts at a time.
    """
    keys, at = [np.zeros(0, np.uint64)], 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SPLIT_BYTES):
        keys.append(_shingle_keys(part.column("text"), n) + (np.uint64(at) << np.uint64(48)))
        at += part.num_rows
    flat = np.concatenate(keys)
    return (flat >> np.uint64(48)).astype(np.int64), flat & _LOW


def _signatures(owner: np.ndarray, shingles: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit signature of each set; equal sets have equal ones."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)))
    bounds = np.searchsorted(owner, np.arange(rows + 1))
    return np.diff(bounds), mix(np.diff(total[bounds])).view(np.int64)


def _measure(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                owner, shingles = shingle_sets(part.column("text"), n)
                sizes, classes = _signatures(owner, shingles, part.num_rows)
                found, counts = np.unique(shingles, return_counts=True)
                hot = counts >= max(3, HOT_SHARE * part.num_rows)
                lists = [None] * part.num_rows
                lists[0] = [{"shingle": s, "n": c} for s, c in zip(found[hot].tolist(), counts[hot].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(lists, pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])))],
                    names=["doc_id", "n_shingles", "class", "hot"],
                )

    return run


def _send(n: int, groups: int, hot: np.ndarray, rank: np.ndarray):
    """Each class's shingles to the group that counts them; hot ones (``rank`` orders them) need no counting and go to any group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                owner, shingles = shingle_sets(part.column("text"), n)
                sizes, classes = _signatures(owner, shingles, part.num_rows)
                once = np.zeros(part.num_rows, bool)
                once[np.unique(classes, return_index=True)[1]] = True
                owner, shingles = owner[once[owner]], shingles[once[owner]]
                at = np.searchsorted(hot, shingles)
                is_hot = at < len(hot)
                is_hot[is_hot] = hot[at[is_hot]] == shingles[is_hot]
                names = np.stack([classes, sizes], 1)
                yield pack((shingles[~is_hot] % np.uint64(groups)).astype(np.int64), owner[~is_hot], shingles[~is_hot], names, 6)
                if is_hot.any():
                    any_group = (classes[owner[is_hot]] % groups).astype(np.int64)
                    yield pack(any_group, owner[is_hot], shingles[is_hot], names, 6, extra=rank[at[is_hot]])

    return run


def _count(groups: int):
    """Keep the shingles that several classes hold and send them, with their counts, to the group that gathers the class."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hot = [r for r in rows if r["extra"]]
        names, owner, shingles, _ = unpack([r for r in rows if not r["extra"]], 6, 2)
        order = np.lexsort((names[owner, 0], shingles))
        owner, shingles = owner[order], shingles[order]
        fresh = np.ones(len(order), bool)  # a class is sent by every slice that holds it
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (names[owner[1:], 0] != names[owner[:-1], 0])
        owner, shingles = owner[fresh], shingles[fresh]
        held = np.diff(np.flatnonzero(np.diff(shingles, prepend=~shingles[:1])), append=len(shingles))
        held = np.repeat(held, held)
        order = np.flatnonzero(held > 1)
        order = order[np.argsort(owner[order], kind="stable")]
        out = [pack(names[owner[order], 0] % groups, owner[order], shingles[order], names, 6, extra=held[order])]
        if hot:
            names, owner, shingles, held = unpack(hot, 6, 2)
            out.append(pack(names[owner, 0] % groups, owner, shingles, names, 6, extra=held))
        return pa.Table.from_batches(out)

    return run


def _gather(percent: int):
    """The classes whose prefix holds a shared shingle: their size, shared shingles from rare to frequent, and how many of those the prefix has."""

    def run(table: pa.Table) -> pa.Table:
        names, owner, shingles, held = unpack(table.to_pylist(), 6, 2)
        classes, sizes = names[:, 0], names[:, 1]
        order = np.lexsort((shingles, held, classes[owner]))
        owner, shingles = owner[order], shingles[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (classes[owner[1:]] != classes[owner[:-1]])
        owner, shingles = owner[fresh], shingles[fresh]
        starts = np.flatnonzero(np.diff(classes[owner], prepend=~classes[owner][:1]))
        ends = np.append(starts[1:], len(owner))
        size = sizes[owner[starts]]
        prefix = size - -(-size * percent // 100) + 1 - (size - (ends - starts))
        keep = np.flatnonzero(prefix > 0)
        picked = join_ranges(starts[keep], ends[keep])
        offsets = np.concatenate(([0], np.cumsum(ends[keep] - starts[keep])))
        return pa.table(
            {
                "class": pa.array(classes[owner[starts[keep]]], pa.int64()),
                "size": pa.array(size[keep], pa.int64()),
                "prefix": pa.array(prefix[keep].astype(np.int32)),
                "shingles": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles[picked].astype(np.int64))),
            }
        )

    return run


def link_sets(sizes: np.ndarray, sets: list[np.ndarray], sides: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join sets that are given by their sizes and their shared elements (sorted).

    Returns for each set how many others it links with, and a label that is
    equal for sets which links connect. With ``sides``, only pairs of different sides count.
    """
    order = np.argsort(sizes, kind="stable")
    size, total = sizes[order], len(order)
    lengths = np.array([len(sets[i]) for i in order])
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    element = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1] if total else np.zeros(0, np.int64)
    index = np.sort(element * total + np.repeat(np.arange(total), lengths))  # each element's sets, by position in size order

    def overlaps(elements: np.ndarray, low: int, high: int) -> np.ndarray:
        """For each set at the positions ``low`` to ``high``, how many of the elements it holds."""
        found = join_ranges(np.searchsorted(index, elements * total + low), np.searchsorted(index, elements * total + high))
        return np.bincount(index[found] % total - low, minlength=high - low)

    links, label = np.zeros(total, np.int64), np.arange(total)
    model, answer = np.zeros(0, np.int64), np.zeros(total, np.int64)  # the set last probed in full, and its overlaps with all sets
    for i in range(total):
        own = np.sort(element[bounds[i] : bounds[i + 1]])
        low = int(np.searchsorted(size, -(-size[i] * percent // 100)))
        if low == i:
            continue
        if 2 * answer[i] > len(own):
            more, less = np.setdiff1d(own, model, True), np.setdiff1d(model, own, True)
            shared = answer[low:i] + overlaps(more, low, i) - overlaps(less, low, i)
        elif i - low > 64:
            model, answer = own, overlaps(own, 0, total)
            shared = answer[low:i]
        else:
            shared = overlaps(own, low, i)
        linked = 100 * shared >= percent * (size[i] + size[low:i] - shared)
        if sides is not None:
            linked &= sides[order[low:i]] != sides[order[i]]
        partners = low + np.flatnonzero(linked)
        if len(partners):
            links[i] += len(partners)
            links[partners] += 1
            joined = np.unique(np.append(label[partners], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    back = np.empty(total, np.int64)
    back[order] = np.arange(total)
    return links[back], order[label][back]


def _link_cell(percent: int):
    def run(table: pa.Table) -> pa.Table:
        classes, sizes = table["class"].to_numpy(), table["size"].to_numpy()
        blocks, sides = table["block"].to_numpy(), table["side"].to_numpy()
        whole = table["first"][0].as_py() == table["second"][0].as_py()
        sets = table["shingles"].combine_chunks()
        offsets, flat = sets.offsets.to_numpy(), sets.values.to_numpy()
        links, heads = np.zeros(len(classes), np.int64), classes.copy()
        order = np.argsort(blocks, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            if len(at) > 1:
                links[at], head = link_sets(sizes[at], [flat[offsets[i] : offsets[i + 1]] for i in at], None if whole else sides[at], percent)
                heads[at] = classes[at][head]
        return pa.table({"class": classes, "head": heads, "n_links": links})

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``component_id`` is the smallest ``doc_id`` that links of at least
    ``percent`` percent Jaccard similarity reach, ``n_links`` the number of
    other distinct sets that link with the document's. A null text, or one
    without words, has no shingles and is linked with nothing. Rows that repeat
    a ``doc_id`` each get a row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    measured = materialize(docs.mapInArrow(_measure(words), "doc_id long, n_shingles long, class long, hot array<struct<shingle:long,n:long>>"), "near-measured")
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    groups = 1 + total // GROUP_VALUES
    listed = measured.select(F.explode("hot").alias("h")).groupBy("h.shingle").agg(F.sum("h.n").alias("n")).orderBy(F.desc("n"), "shingle").limit(HOT_MOST)
    ranked = Counter({r["shingle"]: r["n"] for r in listed.collect()}).most_common()  # bounded by HOT_MOST
    hot = np.array(sorted(s for s, _ in ranked), np.uint64)
    place = {s: i for i, (s, _) in enumerate(reversed(ranked))}
    rank = np.array([(1 << 31) + place[int(s)] for s in hot], np.uint32)  # after all counted shingles, the most frequent last

    sent = docs.mapInArrow(_send(words, groups, hot, rank), PACKED)
    shared = sent.groupBy("part").applyInArrow(_count(groups), PACKED)
    sets = materialize(shared.groupBy("part").applyInArrow(_gather(percent), "class long, size long, prefix int, shingles array<long>"), "near-sets")

    postings = sets.select("class", F.explode(F.slice("shingles", F.lit(1), F.col("prefix"))).alias("shingle"))
    first = postings.groupBy("shingle").agg(F.min("class").alias("v"), F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = components(postings.join(first, "shingle").select(F.col("class").alias("u"), "v"), "near-blocks")

    members = materialize(sets.join(blocks.select(F.col("node").alias("class"), F.col("component").alias("block")), "class"), "near-members")
    widths = members.groupBy("block").agg((1 + F.floor(F.sum(F.size("shingles")) / CELL_VALUES)).cast("int").alias("sides"))
    dealt = members.join(widths, "block").withColumn("side", F.pmod(F.hash("class"), "sides"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))).select(
        "class", "size", "shingles", "block", "side",
        F.least("side", "other").alias("first"),
        F.greatest("side", "other").alias("second"),
        F.when(F.col("sides") == 1, F.pmod(F.hash("block"), F.lit(8 * groups))).otherwise(F.col("block")).alias("cell"),
    )
    links = materialize(cells.groupBy("cell", "first", "second").applyInArrow(_link_cell(percent), "class long, head long, n_links long"), "near-links")
    joined = components(links.select(F.col("class").alias("u"), F.col("head").alias("v")), "near-components")
    counted = links.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    labels = counted.join(joined.withColumnRenamed("node", "class"), "class", "left")

    placed = measured.select("doc_id", "n_shingles", "class").join(labels, "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class"))
    heads = placed.groupBy("component").agg(F.min("doc_id").alias("head"))
    return placed.join(heads, "component").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("head")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_of_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, but for those whose group has a smaller ``doc_id``."""
    gone = near_duplicate_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
