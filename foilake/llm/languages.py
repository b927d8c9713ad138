"""Language identification by compression.

A text is compressed once for each language, with a zstandard dictionary of raw
text in that language, and belongs to the one that makes it smallest. A narrow
margin to the second smallest means that the text doesn't tell.

A long text is compressed in chunks, each with the whole dictionary. In one go it
would soon be its own dictionary, and the same size in every language.

Texts are compared as lower-case letters and single spaces, so that digits,
mark-up and capitals count for no language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
#: Texts below this size leave few matches and are searched more thoroughly.
SHORT_BYTES, SHORT_LEVEL, LONG_LEVEL = 2_000, 12, 5
CHUNK_BYTES = 2_000
#: Less text than this tells too little of a language.
LEAST_DICTIONARY_BYTES = 4_000
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The text's lower-case letters in UTF-8, with one space for anything between them and at both ends; empty without letters."""
    words = _OTHER.sub(" ", text.lower()).strip()
    return f" {words} ".encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""  # some signs, as ½, count as word characters


def _openings(size: int):
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([letters(t.as_py())[:size] for t in texts], pa.binary())

    return F.arrow_udf(run, "binary")


def fit_languages(labelled: DataFrame, dictionary_bytes: int = 64_000, texts: int = 400, model_bytes: int = 12_800_000) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``labelled`` (``text``, ``lang``; rows with a null in either are skipped).

    Every label is learnt, from the ``texts`` distinct texts with the smallest
    hashes. They share ``dictionary_bytes`` equally; what short ones leave goes to
    the others. The model is bounded, whatever the table's size: so many labels
    that their dictionaries would exceed ``model_bytes`` get smaller ones, of fewer
    texts. More labels than leave ``LEAST_DICTIONARY_BYTES`` for each are an error.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("_key"))
    most = model_bytes // LEAST_DICTIONARY_BYTES
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("_key").alias("_texts")).limit(most + 1).collect()
    if len(counts) > most:
        raise ValueError(f"more than {most} languages don't fit into a model of {model_bytes} bytes")
    size = min(dictionary_bytes, model_bytes // max(1, len(counts)))
    texts = max(1, texts * size // dictionary_bytes)
    known = labelled.sparkSession.createDataFrame(counts, "lang string, _texts long")
    place = F.pmod("_key", F.lit(1 << 30)) / (1 << 30)
    some = rows.join(F.broadcast(known), "lang").where(place * F.col("_texts") < 2 * texts + 20)  # about twice as many as needed
    opened = some.select("lang", "_key", "text").distinct().select("lang", "_key", _openings(size)(F.col("text")).alias("part"))
    by_key = Window.partitionBy("lang").orderBy("_key", "part")
    chosen = opened.where(F.length("part") > 0).withColumn("_n", F.row_number().over(by_key)).where(F.col("_n") <= texts)
    # By increasing length, what is left over the texts left is greatest where texts begin to be cut: that is everyone's share.
    by_size = Window.partitionBy("lang").orderBy(F.length("part"), "_n").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("lang")
    left = size - F.coalesce(F.sum(F.length("part")).over(by_size), F.lit(0))
    shares = chosen.withColumn("_share", left / (F.count(F.lit(1)).over(whole) - F.count(F.lit(1)).over(by_size)))
    cut = shares.withColumn("_share", F.max("_share").over(whole).cast("int")).select("lang", "_n", F.expr("substring(part, 1, _share)").alias("part"))
    samples: dict[str, list[bytes]] = {}
    for row in sorted(cut.collect(), key=lambda r: (r["lang"], r["_n"])):
        samples.setdefault(row["lang"], []).append(bytes(row["part"]))
    fitted = {lang: b"".join(parts) for lang, parts in samples.items()}
    return {lang: content for lang, content in fitted.items() if len(content) >= 8}  # the least that zstandard takes


def _compressors(dictionaries: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries.values():
        settings = zstandard.ZstdCompressionParameters.from_level(level, dict_size=len(content), write_content_size=0)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        out.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))
    return out


def _chunks(plain: bytes) -> list[bytes]:
    """The text in as few chunks of up to ``CHUNK_BYTES`` as possible, about equally long."""
    size = -(-len(plain) // -(-len(plain) // CHUNK_BYTES))
    return [plain[i : i + size] for i in range(0, len(plain), size)]


def _identify(dictionaries: dict[str, bytes]):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = list(dictionaries)
        short, long = _compressors(dictionaries, SHORT_LEVEL), _compressors(dictionaries, LONG_LEVEL)
        for texts in batches:
            pa.default_memory_pool().release_unused()  # what earlier batches and tasks of this worker left
            langs, scores = [], []
            for text in texts:
                plain = letters(text.as_py() or "")
                if not plain or not names:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                chunks = _chunks(plain)
                sizes = np.array([sum(len(c.compress(chunk)) for chunk in chunks) for c in (short if len(plain) < SHORT_BYTES else long)])
                best = int(sizes.argmin())
                second = np.delete(sizes, best).min(initial=sizes.sum() if len(sizes) > 1 else len(plain) + sizes[best])
                langs.append(names[best])
                scores.append(float(1 - sizes[best] / second))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return run


def identify(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    ``score`` is how much smaller the best language makes the text than the
    second best, from 0 to 1, whatever the text's length. Of equal ones the first label is taken, with score
    0. A null text, or one without a letter, is ``und`` with score 0, as is every
    text when there are no dictionaries.
    """
    ordered = dict(sorted(dictionaries.items()))
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return F.arrow_udf(_identify(ordered), schema)(text)


def keep_identified(docs: DataFrame, least_score: float = 0.02) -> DataFrame:
    """The rows of ``docs``, all columns, whose language is clear: ``score`` of at least ``least_score``.

    The dictionaries are fitted on the rows that have a ``lang``. On labelled
    texts that they were not fitted on, from 40 letters to 1 MB, the default
    rejects at most 1 in 200 of those identified rightly, and about half of the
    others.
    """
    found = docs.withColumn("_found", identify(docs["text"], fit_languages(docs)))
    return found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= least_score)).drop("_found")
