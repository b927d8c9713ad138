"""Numbered records of large CSV files, the malformed ones included.

Spark's own reader takes a file with line breaks in quoted cells as a whole, and
doesn't say where in it a record stands. Here every file is read in parts, by
lines. Whether a part starts inside a quoted cell depends on all parts before it,
so each counts its quotes, and its records for either case. Those few numbers are
combined in file order; then every line knows the number of its record.

A quote character counts wherever it stands, so one that is never closed makes
the rest of its file a single record.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foilake.sources.files import from_windows
from foilake.sources.versions import materialize

_STATE = "open boolean, closes boolean, before_outside long, before_inside long, line long"


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line its place in its part, whether an odd number of quotes stands before it and before its end, and how many
    records end before it if the part starts outside or inside a quoted cell. The lines of a part come in order."""
    part, state = None, (0, 0, 0, 0)
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        odd = pc.bit_wise_and(pc.count_substring(text, '"'), 1).to_numpy()
        blank = pc.is_in(text, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        keys = list(zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        columns = []
        for a, b in zip(cuts, cuts[1:]):
            quotes, outside, inside, line = state if keys[a] == part else (0, 0, 0, 0)
            after = (quotes + np.cumsum(odd[a:b])) % 2
            opened = np.concatenate(([quotes], after[:-1]))
            # A blank line is no record, unless it belongs to a quoted cell.
            ends = [(after == case) & ~(blank[a:b] & (opened == case)) for case in (0, 1)]
            counts = [first + np.concatenate(([0], np.cumsum(e))) for first, e in zip((outside, inside), ends, strict=True)]
            columns.append([opened > 0, after > 0, counts[0][:-1], counts[1][:-1], np.arange(line, line + b - a)])
            part, state = keys[b - 1], (int(after[-1]), int(counts[0][-1]), int(counts[1][-1]), line + b - a)
        found = [pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "open", "closes", "before_outside", "before_inside", "line"])


#: The files of each source and their encoding: ``UTF-8``, ``ISO-8859-1`` or ``windows-1252``.
Sources = Mapping[str, tuple[str | Sequence[str], str]]


def _lines(spark: SparkSession, source: str, paths: str | Sequence[str], encoding: str) -> DataFrame:
    text = F.col("value")
    if encoding.upper() != "UTF-8":
        text = F.decode(text.cast("binary"), "ISO-8859-1" if encoding.lower() == "windows-1252" else encoding)
    if encoding.lower() == "windows-1252":
        text = from_windows(text)
    read = spark.read.option("lineSep", "\n").text(paths)
    return read.select(F.lit(source).alias("source"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), text.alias("text"))


def cell_count(text: Column) -> Column:
    """How many cells a record has: one more than its commas outside quotes."""
    return 1 + F.length(F.regexp_replace(F.regexp_replace(text, '"[^"]*"', ""), "[^,]", ""))


def read_csv_records(spark: SparkSession, sources: Sources) -> DataFrame:
    """``source, path, record_no, text`` for every record, the header being number 1.

    ``text`` is the record as it stands in the file, line breaks inside it
    included and the last one not. Blank lines between records don't count.
    """
    read = reduce(DataFrame.union, [_lines(spark, name, paths, encoding) for name, (paths, encoding) in sources.items()])
    lines = materialize(read.mapInArrow(_count_lines, f"source string, path string, start long, text string, {_STATE}"), "csv-lines")
    in_file = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    outside = ~F.col("closes") & ~((F.col("open") == F.lit(False)) & F.col("text").isin("", "\r"))
    inside = F.col("closes") & ~(F.col("open") & F.col("text").isin("", "\r"))
    parts = (
        lines.groupBy("path", "start")
        .agg(F.max_by("closes", "line").cast("int").alias("odd"), F.count_if(outside).alias("outside"), F.count_if(inside).alias("inside"))
        .withColumn("starts_inside", F.coalesce(F.sum("odd").over(in_file), F.lit(0)) % 2 == 1)
        .withColumn("earlier", F.coalesce(F.sum(F.when(F.col("starts_inside"), F.col("inside")).otherwise(F.col("outside"))).over(in_file), F.lit(0)))
        .select("path", "start", "starts_inside", "earlier")
    )
    placed = lines.join(parts, ["path", "start"]).select(
        "source", "path", "start", "line", "text",
        (F.col("open") != F.col("starts_inside")).alias("goes_on"),
        (F.col("closes") != F.col("starts_inside")).alias("unfinished"),
        (1 + F.col("earlier") + F.when(F.col("starts_inside"), F.col("before_inside")).otherwise(F.col("before_outside"))).alias("record_no"),
    )
    whole = placed.where("not goes_on and not unfinished and text not in ('', '\r')").select("source", "path", "record_no", "text")
    pieces = placed.where("goes_on or unfinished").groupBy("source", "path", "record_no").agg(F.sort_array(F.collect_list(F.struct("start", "line", "text"))).alias("lines"))
    joined = pieces.select("source", "path", "record_no", F.array_join("lines.text", "\n").alias("text"))
    return whole.union(joined).withColumn("text", F.regexp_replace("text", r"\r\z", ""))


def load_csv(spark: SparkSession, sources: Sources, columns: Sequence[str]) -> DataFrame:
    """``source, path, record_no, malformed, text`` and the named ``columns`` of every record after the header.

    Columns are found by name in each file's own header; one that a file lacks is
    null. Cells are as written, white space and line breaks included, and empty
    ones null. A record with more or fewer cells than its header is ``malformed``
    and has no cells, only its ``text``.
    """
    records = materialize(read_csv_records(spark, sources).withColumn("cells", cell_count(F.col("text"))), "csv-records")
    headers = records.where("record_no = 1")
    width = headers.agg(F.max("cells")).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))

    def cells(text: Column) -> Column:
        row = F.from_csv(text, F.lit(schema), {"escape": '"', "multiLine": "true"})
        return F.array(*[row[f"c{i}"] for i in range(width)])

    named = headers.select("path", F.col("cells").alias("_width"), F.transform(cells(F.regexp_replace("text", "\\A\ufeff", "")), F.trim).alias("_names"))
    rows = records.where("record_no > 1").join(named, "path")
    rows = rows.withColumn("malformed", F.col("cells") != F.col("_width")).withColumn("_cells", F.when(~F.col("malformed"), cells(F.col("text"))))
    found = [F.nullif(F.get("_cells", F.array_position("_names", F.lit(c)).cast("int") - 1), F.lit("")).alias(c) for c in columns]
    return rows.select("source", "path", "record_no", "malformed", "text", *found)

