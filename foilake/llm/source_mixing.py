"""Mix the sources of a corpus to flattened weights.

A source with share ``p`` of all tokens gets a weight proportional to
``p ** exponent``: 1 keeps the natural shares, 0 gives every source the same.
The exponent is searched for so that the weights reach a wanted entropy, or so
that no document is repeated more often than a limit allows.

The weights are then realised with whole documents. Each source is cut into
blocks of a bounded number of tokens. An epoch is a permutation of the blocks,
and the source's budget takes epochs, then blocks, then the documents of one
last block in the order of their hashes. What a document does follows from its
own columns and that small schedule, so the texts themselves are not sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilake.sources.versions import materialize

#: Exponents tried in one pass, and passes: each narrows the interval to one of its pieces.
PIECES, PASSES = 32, 5


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    words = F.size(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""))
    return F.when(text.isNull(), 0).otherwise(words).cast("long")


def _exponent(sources: DataFrame, repeats: float | None, entropy: float | None, budget: int | None) -> float:
    """Found by repeated section of [0, 1]: the smallest exponent within the limit on repeats, or the largest with the wanted entropy.

    Where none is, the natural shares (1) or equal ones (0) come closest.
    """
    share = F.col("tokens") / F.col("all_tokens")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tries = [low + (high - low) * i / PIECES for i in range(PIECES + 1)]
        raised = sources.where("tokens > 0").withColumn("a", F.explode(F.array(*map(F.lit, tries)))).withColumn("w", F.pow(share, F.col("a")))
        found = raised.groupBy("a").agg(
            (F.log2(F.sum("w")) - F.sum(F.col("w") * F.log2("w")) / F.sum("w")).alias("entropy"),
            (F.max(F.col("w") / share) * (F.lit(budget) / F.max("all_tokens") / F.sum("w") if budget else 1 / F.min(F.col("w") / share))).alias("repeats"),
        )
        good = F.col("repeats") <= repeats + 1e-9 if entropy is None else F.col("entropy") >= entropy - 1e-9
        # More repeats and more entropy both come with a smaller exponent, so the good ones are on one side.
        edge = found.agg(F.min(F.when(good, F.col("a"))), F.max(F.when(good, F.col("a")))).first()
        if edge[0] is None:
            return 1.0 if entropy is None else 0.0
        at = tries.index(edge[0] if entropy is None else edge[1])
        low, high = (tries[max(0, at - 1)], tries[at]) if entropy is None else (tries[at], tries[min(PIECES, at + 1)])
    return high if entropy is None else low


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    repeats: float = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 10_000_000,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, with ``_epoch``, ``_turn`` and ``_weight``.

    ``docs`` has ``doc_id`` and ``source``; ``tokens`` counts a row's tokens. The
    exponent meets ``entropy`` (bits) if given, else keeps every source within
    ``repeats`` passes. ``budget`` is the number of tokens wanted in all; without
    it, the source with most tokens is taken exactly once and all others at
    least once, so nothing is dropped. Sorting by ``_turn`` (0 to 1) interleaves
    the sources in proportion to their weights.

    A null source is a source of its own. Sources without tokens are taken once.
    A document that crosses its source's budget is still taken. Rows that repeat
    a ``doc_id`` are taken equally often.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = materialize(docs.select("source", order.alias("_order"), tokens.alias("_n")), "mixing-tokens")
    sums = rows.groupBy("source").agg(F.sum("_n").alias("tokens"))
    sources = materialize(sums.crossJoin(F.broadcast(rows.agg(F.sum("_n").alias("all_tokens")))), "mixing-sources")  # one row beside each source
    exponent = _exponent(sources, repeats, entropy, budget)

    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.col("all_tokens"), F.lit(exponent))).otherwise(0.0)
    norm = sources.agg(F.sum(raised).alias("norm"), F.min(F.when(F.col("tokens") > 0, raised / F.col("tokens"))).alias("least"))
    taken = F.lit(budget) * raised / F.col("norm") if budget else raised / F.col("least")
    plan = sources.crossJoin(F.broadcast(norm)).select(
        F.col("source").alias("_source"),
        F.when(F.col("norm") > 0, raised / F.col("norm")).otherwise(0.0).alias("_weight"),
        F.when(F.col("tokens") > 0, F.round(taken)).otherwise(0).cast("long").alias("_quota"),
        F.col("tokens").alias("_tokens"),
        (1 + F.floor(F.col("tokens") / block_tokens)).alias("_blocks"),
    )
    plan = materialize(plan, "mixing-plan")

    placed = rows.join(plan, rows["source"].eqNullSafe(plan["_source"])).withColumn("_block", F.pmod("_order", "_blocks"))
    blocks = placed.groupBy("_source", "_block").agg(F.sum("_n").alias("_size"), *[F.first(c).alias(c) for c in ("_weight", "_quota", "_tokens")])
    epochs = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("_quota") / F.greatest("_tokens", F.lit(1))) - 1).cast("int"))
    before = Window.partitionBy("_source", "_epoch").orderBy(F.xxhash64(F.lit(seed), "_epoch", "_block"), "_block").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        blocks.withColumn("_epoch", F.explode(epochs))
        .withColumn("_start", F.col("_epoch") * F.col("_tokens") + F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .where("_start < _quota or _tokens = 0")
    )
    turns = materialize(turns, "mixing-turns")

    # The one block of a source that its budget cuts: documents are taken up to the last whose predecessors leave room.
    cut = turns.where("_start + _size > _quota").select("_source", "_block", (F.col("_quota") - F.col("_start")).alias("_room"))
    inside = Window.partitionBy("_source", "_block").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.select("_source", "_block", "_order", "_n").alias("p")
        .join(cut.alias("c"), F.expr("p._source <=> c._source and p._block = c._block"))
        .select("p._source", "p._block", "_order", "_n", "_room")
        .withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .where("_before < _room")
        .groupBy("_source", "_block").agg(F.max("_order").alias("_last"))
    )
    schedule = turns.alias("t").join(last.alias("l"), F.expr("t._source <=> l._source and t._block = l._block and t._start + t._size > t._quota"), "left")
    schedule = materialize(schedule.select("t.*", "_last"), "mixing-schedule")

    keyed = docs.withColumn("_order", order).join(plan.select("_source", "_blocks"), docs["source"].eqNullSafe(F.col("_source")))
    keyed = keyed.withColumn("_block", F.pmod("_order", "_blocks")).drop("_source", "_blocks").alias("d")
    out = keyed.join(schedule.alias("s"), F.expr("d.source <=> s._source and d._block = s._block and (s._last is null or d._order <= s._last)"))
    within = F.pmod(F.xxhash64("_order", "_epoch"), F.lit(1 << 20)) / (1 << 20)
    turn = F.when(F.col("_quota") > 0, F.least(F.lit(1.0), (F.col("_start") + within * F.col("_size")) / F.col("_quota"))).otherwise(within)
    return out.select(*[F.col(f"d.`{c}`") for c in docs.columns], "_epoch", turn.alias("_turn"), "_weight")
