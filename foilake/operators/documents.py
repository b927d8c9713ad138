"""Measuring stored documents from their bytes: CSV records, spreadsheet rows, WAV seconds.

Runs on the executors over ``binaryFile`` rows (``path, byte_size, content``)
in Arrow batches; only files whose length is unknown and whose type can be
measured from the bytes are passed in. PDF, TIFF and audio or video lengths
come from tool reports instead (``files.measure_from_reports``).
"""

from __future__ import annotations

import csv
import io
import re
import wave
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.operators.files import extension, media_type

MEASURABLE = ("csv", "xlsx", "xlsm", "wav")

_ROW = re.compile(rb"<(?:\w+:)?row[\s>/]")


def _csv_records(data: bytes) -> int:
    text = data.decode("utf-8", errors="replace")
    return sum(1 for _ in csv.reader(io.StringIO(text, newline="")))


def _sheet_rows(data: bytes) -> int:
    total = 0
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        for name in z.namelist():
            if name.startswith("xl/worksheets/") and name.endswith(".xml"):
                total += len(_ROW.findall(z.read(name)))
    return total


def _wav_seconds(data: bytes) -> float:
    with wave.open(io.BytesIO(data)) as w:
        return w.getnframes() / float(w.getframerate())


def measure_bytes(ext: str, data: bytes) -> tuple[int | None, float | None, str | None]:
    """(number_of_rows, duration, error) of one file's bytes."""
    try:
        if ext == "csv":
            return _csv_records(data), None, None
        if ext in ("xlsx", "xlsm"):
            return _sheet_rows(data), None, None
        if ext == "wav":
            return None, _wav_seconds(data), None
    except Exception as exc:  # a damaged file becomes an issue row, not a failed job
        return None, None, f"{type(exc).__name__}: {exc}"
    return None, None, None


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [measure_bytes(e, bytes(c) if c is not None else b"") for e, c in zip(pdf["ext"], pdf["content"])]
        yield pd.DataFrame(
            {
                "path": pdf["path"],
                "number_of_rows": pd.array([o[0] for o in out], dtype="Int64"),
                "duration": [o[1] for o in out],
                "error": [o[2] for o in out],
            }
        )


def measure_documents(files: DataFrame) -> DataFrame:
    """``path, media_type, byte_size, number_of_rows, duration, error`` for measurable files."""
    typed = files.select("path", "byte_size", "content", extension("path").alias("ext"))
    measured = typed.where(F.col("ext").isin(*MEASURABLE)).select("path", "ext", "content").mapInPandas(
        _measure, "path string, number_of_rows bigint, duration double, error string"
    )
    return files.select("path", "byte_size", media_type("path").alias("media_type")).join(measured, "path", "left")
