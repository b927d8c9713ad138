"""Prepare a corpus for training: from a table of documents to packed token sequences.

Each stage gets what the one before it kept, written as Parquet and read again,
so a lost executor or a failed stage costs that stage only. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.llm.exact_duplicates import drop_exact_duplicates
from foilake.llm.jobs import pack_token_pieces
from foilake.llm.languages import keep_identified
from foilake.llm.near_duplicates import keep_one_of_near_duplicates
from foilake.llm.source_mixing import mix_sources, word_count
from foilake.sources.versions import work_dir


#: Most text handed to a Python worker at once. By default 10,000 documents go together, whatever their length.
BATCH_BYTES = 8_000_000


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or equally well explained by two languages."""
    _bound_batches(spark)
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the document with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _bound_batches(spark)
    return keep_one_of_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice each; every document stays at least once."""
    return mix_sources(docs, word_count(F.col("text")), repeats=2.0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048.

    A row is a piece of a document: ``ids`` holds its tokens as 32-bit
    little-endian numbers, which stand in sequence ``sequence_id`` from
    ``offset`` on. Sequences have no gaps.
    """
    _bound_batches(spark)
    return pack_token_pieces(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact duplicates", drop_copies),
    ("drop near duplicates", drop_near_copies),
    ("mix sources", balance_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each result is a new folder under the work directory."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus/run-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
