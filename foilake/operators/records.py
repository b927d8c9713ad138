"""Generic record operators: latest version, first value with conflicts, numbering, ranking.

These are the order-dependent steps of the pipeline written so that they
partition on their keys, aggregate map-side before shuffling, and never pull a
whole group into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilake.sources.versions import materialize


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as ``max_by`` over a struct, so each map task reduces its own rows of
    a key before the shuffle; a key holding a third of the table costs no more
    than any other. ``order`` must end in a unique column for a total order.
    ``keep`` names the columns of the winning row to return (default: all).
    The optimizer cannot prune fields out of the packed struct, so callers that
    need a few columns of a wide table name them here and the scan reads only
    those plus the keys and the order.
    """
    others = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    ordering = F.struct(*_cols(order))
    packed = F.struct(*[F.col(c) for c in others])
    out = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_latest"))
    return out.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in others])


def version_summary(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str) -> DataFrame:
    """Latest row per key plus first and last ``time_col`` and the number of versions.

    One aggregation with partial (map-side) combine; the result has the key
    columns, every other column of the winning row, and ``_first``, ``_last``
    and ``_versions``.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*_cols(order))
    packed = F.struct(*[F.col(c) for c in others])
    out = df.groupBy(*keys).agg(
        F.max_by(packed, ordering).alias("_latest"),
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("_versions"),
    )
    return out.select(
        *keys,
        *[F.col("_latest").getField(c).alias(c) for c in others],
        "_first",
        "_last",
        "_versions",
    )


def first_with_conflicts(df: DataFrame, key: str, value: str, order: Sequence[str | Column]) -> tuple[DataFrame, DataFrame]:
    """First value per key in ``order``, and every other distinct value of the key.

    Returns ``(firsts, conflicts)``: ``firsts`` has ``key, value, conflicts``
    (the count of other distinct values) and ``conflicts`` one row per other
    value with its first position. Two partial aggregations, no collected lists.
    """
    ordering = F.struct(*_cols(order))
    per_value = df.groupBy(key, value).agg(F.min(ordering).alias("_first_at"))
    firsts = per_value.groupBy(key).agg(
        F.min_by(F.col(value), F.col("_first_at")).alias(value),
        (F.count(F.lit(1)) - 1).alias("conflicts"),
    )
    conflicts = (
        per_value.alias("v")
        .join(firsts.select(key, F.col(value).alias("_winner")), key)
        .where(~F.col(value).eqNullSafe(F.col("_winner")))
        .select(key, F.col(value), F.col("_winner").alias("first_" + value), "_first_at")
    )
    return firsts.select(key, value, "conflicts"), conflicts


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str = "record_no", start: int = 1) -> DataFrame:
    """Number rows within each ``group`` by ``order``; the first row gets ``start`` (skew-proof ranking)."""
    ranked = rank_within(df, group, [F.col(c).asc_nulls_last() for c in order], "_pos")
    return ranked.withColumn(name, F.col("_pos") + F.lit(start - 1)).drop("_pos")


def _ranked_chunks(df: DataFrame, group: str | None, order: Sequence[Column], name: str) -> DataFrame:
    """Position of each row in ``order`` (within ``group`` when given), computed from one range-partitioned sort.

    The frame is range-partitioned on ``(group, *order)`` and sorted within
    partitions, so a large group is split over many tasks, and written once with
    each row's partition and place. Chunk sizes and rows are then read from the
    same files: partitioning the frame twice could cut it at different places.
    Each partition is cut into chunks (one per group it holds); chunk sizes are
    counted, and a chunk's offset is the total size of the same group's chunks
    in earlier partitions. The chunk table has at most one row per partition and
    group, and the offset window runs per group over at most one row per
    partition, so no step gathers a group's rows into one task. A row's position
    is its chunk's offset plus its place in the chunk. ``order`` must be a total
    order.
    """
    keys = ([F.col(group).asc_nulls_last()] if group else []) + list(order)
    gcols = [group] if group else []
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()), "ranked")
    chunks = tagged.groupBy("_part", *gcols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy(*gcols) if gcols else Window.partitionBy(F.lit(0))
    offsets = chunks.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(earlier.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(F.col("_part").alias("_cpart"), *[F.col(g).alias("_cgroup") for g in gcols], "_offset", "_first")
    cond = F.col("_part") == F.col("_cpart")
    for g in gcols:
        cond = cond & F.col(g).eqNullSafe(F.col("_cgroup"))
    out = tagged.join(offsets, cond)
    rank = F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(1)
    return out.withColumn(name, rank).drop("_part", "_mono", "_cpart", "_cgroup", "_offset", "_first")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in a total ``order`` over the whole frame (see ``_ranked_chunks``)."""
    return _ranked_chunks(df, None, order, name)


def rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row inside its ``group`` under ``order``, skew-proof (see ``_ranked_chunks``)."""
    return _ranked_chunks(df, group, order, name)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, without sorting a whole group in one task.

    Rows are first spread over ``salts`` sub-groups by a hash of the order
    columns; each sub-group keeps its own first ``k`` and only those candidates
    (at most ``salts * k`` per group) meet in the final per-group window.
    """
    salt = F.pmod(F.hash(*order), F.lit(salts))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    firsts = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return firsts.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_salt", "_r")


def with_previous(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value in the previous row of the same group.

    Rows are ranked over the global order ``(group, *order)`` and each row is
    equi-joined to the row ranked just before it, so a group holding most of
    the rows is spread over all tasks, unlike a ``lag`` window partitioned by it.
    """
    ranked = global_rank(df, [F.col(group).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order]], "_r")
    prev = ranked.select(
        (F.col("_r") + 1).alias("_r"),
        F.col(group).alias("_prev_group"),
        *[F.col(c).alias("prev_" + c) for c in carry],
    )
    joined = ranked.join(prev, "_r", "left")
    same = F.col("_prev_group").eqNullSafe(F.col(group)) & F.col("_prev_group").isNotNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col("prev_" + c)).alias("prev_" + c) for c in carry],
        (~F.coalesce(same, F.lit(False))).alias("is_first"),
    )
