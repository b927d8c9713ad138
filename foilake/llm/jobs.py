"""Ready-made jobs ``job(spark, tables_dir) -> DataFrame`` over the ``documents`` and ``pages`` tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foilake.llm.exact_duplicates import exact_duplicates
from foilake.llm.fill_in_middle import fill_in_middle, restore
from foilake.llm.languages import UNDETERMINED, fit_languages, identify
from foilake.llm.near_duplicates import near_duplicate_groups
from foilake.llm.page_text import extract_main_text
from foilake.llm.repeated_passages import remove_repeated_passages
from foilake.llm.secrets import FORMATS, RULES, find_secrets
from foilake.llm.sequence_packing import pack_sequences
from foilake.llm.source_mixing import mix_sources, word_count
from foilake.llm.tokens import token_pieces
from foilake.llm.tree_encoding import decode_ids, encode_texts

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as often as the mixture takes it: at most two passes over any source, none of the largest repeated."""
    docs = _documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    mixed = mix_sources(docs, F.col("n_words"), repeats=2.0)
    return mixed.withColumnsRenamed({"_epoch": "epoch", "_turn": "turn", "_weight": "weight"})


def remove_repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many words go because an earlier document has the passage, and the digest of what stays."""
    kept = remove_repeated_passages(_documents(spark, tables_dir), window=13)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def pack_token_pieces(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it stands in sequences of 2048 tokens."""
    return pack_sequences(_token_pieces(docs, tokenizer_dir), capacity=2048)


def _token_pieces(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    return token_pieces(docs, os.path.join(tokenizer_dir, TOKENIZER), capacity=2048)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens, and the checksum of its token ids.

    The tokenizer is that of the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = _token_pieces(_documents(spark, tables_dir), os.environ["TOKENIZER_DIR"])
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=2048)


def exact_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of all with its text."""
    return exact_duplicates(_documents(spark, tables_dir))


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _documents(spark, tables_dir)
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), fit_languages(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.lang", F.lit(UNDETERMINED)).alias("lang_pred"), F.col("found.score").alias("score"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in every document: counts by kind and a digest for the general rules, and all spans, also those of known formats."""
    general = [r.kind for r in RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(_documents(spark, tables_dir), (*RULES, *FORMATS)).withColumnRenamed("spans", "found")
    own = listed(F.filter("found", lambda s: s["kind"].isin(general)))
    return found.select("doc_id", *map(count, general), F.sha2(own.cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document its group of near-duplicates: five-word shingles, Jaccard similarity of 80 percent."""
    return near_duplicate_groups(_documents(spark, tables_dir), words=5, percent=80)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, and the digests of the rearranged text and of the text rebuilt from it."""
    moved = fill_in_middle(_documents(spark, tables_dir))
    rebuilt = restore(F.col("text"), F.col("form"))
    return moved.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"), F.sha2(rebuilt.cast("binary"), 256).alias("restored_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and the digests of its token ids and of the text they decode to.

    The tokenizer is that of the folder that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    decoded = decode_ids(encode_texts(_documents(spark, tables_dir), file), file)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
