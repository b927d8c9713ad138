"""Exact duplicates, with very frequent texts resolved where they are read.

Texts are compared by the SHA-256 of their form with A-Z lower-cased. A
Misra-Gries summary, kept while the digests stream by, names every digest that
more than a given share of the rows has. Those are counted exactly, and the few
that prove frequent are broadcast with their winning document: at most
``1 / share`` rows, however large the table is. Rows with such a digest are
decided without a shuffle; all others are shuffled by digest, where no group
can hold more than that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilake.sources.versions import materialize

EXACT_DUPLICATES_SQL = """
WITH digests AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
), decided AS (
  SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, text_sha256
  FROM digests WINDOW w AS (PARTITION BY text_sha256)
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM decided
"""


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with A-Z lower-cased, in UTF-8; a null text counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.sha2(lowered.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, share: float = 0.001) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Of equal texts the row with the largest ``doc_id`` stays. Null and empty
    texts are equal. Rows that repeat both ``doc_id`` and text are one document:
    they count in ``group_size`` and stay or go together.
    """
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    frequent = digests.stat.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    total = digests.count()
    winners = (
        digests.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > share * total)
    )
    hot = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    rest = (
        digests.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
        .withColumn("keep_id", F.max("doc_id").over(same))
        .withColumn("group_size", F.count(F.lit(1)).over(same))
    )
    decided = hot.unionByName(rest)
    return decided.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, share: float = 0.001) -> DataFrame:
    """The rows of ``docs``, all columns, whose text no row with a larger ``doc_id`` repeats."""
    gone = exact_duplicates(docs, share).where("not kept").select(F.col("doc_id").alias("_gone_id"), F.col("text_sha256").alias("_gone_text"))
    return docs.join(gone, (docs["doc_id"] == F.col("_gone_id")) & (text_digest(docs["text"]) == F.col("_gone_text")), "left_anti")
