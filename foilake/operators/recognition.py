"""Which stored PDFs are scans that need text recognition, each decided once.

A ledger of decisions, kept by path and file digest, remembers what has been
tested: only new and changed files are tested again. A flag that a released
attachment already carries counts as it is.

Every join here is a merge join. Spark guesses a side's size from its compressed
files, in which texts and attachment lists are many times smaller than in memory,
and would collect a large side on the driver to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.operators import files as stored
from foilake.operators import staged

LEDGER = "path string, sha1 string, scan boolean"


def pdf_flags(files: DataFrame, latest_bc: DataFrame) -> DataFrame:
    """``file_id, path`` (lower-cased)``, sha1, identifier, flag`` of each stored BC and NL PDF.

    ``identifier`` is that of the record which released the file, and ``flag``
    whether one of its attachments says that the file is a scan, null if none says.
    """
    path = F.lower("path")
    pdfs = files.where(path.rlike(r"\A(?:bc|nl)/(?s:.*)\.pdf\z")).select("file_id", path.alias("path"), "sha1")
    entries = staged.attachment_storage_paths(latest_bc, carry=["identifier"])
    released = entries.groupBy(path.alias("path")).agg(F.min("identifier").alias("identifier"), F.max("entry.scan").alias("flag"))
    return pdfs.join(released.hint("merge"), "path", "left")


def new_decisions(files: DataFrame, latest_bc: DataFrame, ledger: DataFrame) -> DataFrame:
    """``LEDGER`` rows for the PDFs that have a text, no flag and no decision yet. Only their texts are tested."""
    known = ledger.select("path", "sha1").distinct()
    todo = pdf_flags(files, latest_bc).where("flag is null").join(known.hint("merge"), ["path", "sha1"], "left_anti")
    texts = files.where(F.col("extracted_text").isNotNull()).select("file_id", "extracted_text")
    tested = stored.flag_scanned(todo.join(texts.hint("merge"), "file_id"), keep=("path", "sha1"))
    return tested.groupBy("path", "sha1").agg(F.max("needs_ocr").alias("scan"))


def recognition_plan(files: DataFrame, latest_bc: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per source and month of release, how many files are scans, and their bytes and pages."""
    decided = ledger.groupBy("path", "sha1").agg(F.max("scan").alias("scan"))
    scans = pdf_flags(files, latest_bc).join(decided.hint("merge"), ["path", "sha1"], "left").where(F.coalesce("flag", "scan"))
    pages, _ = stored.report_measures()
    measured = scans.select("file_id", "path").join(files.select("file_id", "byte_size", pages).hint("merge"), "file_id")
    folders = F.split("path", "/")
    return measured.groupBy(folders[0].alias("source"), F.concat_ws("-", folders[1], folders[2]).alias("month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("byte_size"), F.lit(0)).alias("byte_size"),
        F.coalesce(F.sum("number_of_pages"), F.lit(0)).alias("number_of_pages"),
    )
