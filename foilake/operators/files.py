"""Operators over stored attachment files (listed with size, digest and tool reports).

Measuring a file means reading its length from the text a media tool printed
about it: page counts of PDFs and TIFFs and durations of audio and video. The
reports are a column, so measuring is a set of native string expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.text import squish
from foilake.functions.text import _col, literal_map
from foilake.operators.issues import issues

# Seconds per unit of a media tool's duration text ("1h 2mn 3s 500ms").
DURATION_UNITS = {"h": 3600.0, "mn": 60.0, "s": 1.0, "ms": 0.001}

AUDIO_VIDEO = ("mp3", "wav", "mp4")


def extension(path: Column | str) -> Column:
    """Lower-cased text after the last ``.`` of a path."""
    return F.lower(F.substring_index(_col(path), ".", -1))


def media_type(path: Column | str, types: Mapping[str, str] = V.MEDIA_TYPES) -> Column:
    """Media type of a path's extension, in any case; null when unknown."""
    m = literal_map(types)
    return F.try_element_at(m, extension(path))


def media_types(files: DataFrame) -> DataFrame:
    """``file_id, ext, media_type, known`` for every stored file."""
    ext = extension("path")
    mt = media_type("path")
    return files.select("file_id", ext.alias("ext"), mt.alias("media_type"), mt.isNotNull().alias("known"))


def unknown_media_issues(typed: DataFrame) -> DataFrame:
    """An issue per file whose extension has no media type."""
    return issues(typed.where(~F.col("known")), "stored_files", F.col("file_id"), "unknown_media_type", "path", F.col("ext"), None)


def duration_text(report: Column | str) -> Column:
    """The rest of the first report line that reads ``Duration`` + spaces + ``: ``; null when none."""
    line = F.regexp_extract(_col(report), r"(?md)^Duration +: ([^\n]*)", 1)
    has = _col(report).rlike(r"(?md)^Duration +: ")
    return F.when(has, line)


def parse_duration(text: Column | str, units: Mapping[str, float] = DURATION_UNITS) -> Column:
    """Seconds from tokens of digits followed by a unit; any unknown unit gives null."""
    t = _col(text)
    values = F.regexp_extract_all(t, F.lit(r"(\d+)([A-Za-z]+)"), 1)
    names = F.regexp_extract_all(t, F.lit(r"(\d+)([A-Za-z]+)"), 2)
    m = F.create_map(*[x for k, v in units.items() for x in (F.lit(k), F.lit(v))])
    seconds = F.zip_with(values, names, lambda v, u: v.cast("double") * F.try_element_at(m, u))
    total = F.aggregate(seconds, F.lit(0.0), lambda acc, s: acc + s)
    return F.when(t.isNotNull(), total)


def report_duration(report: Column | str) -> Column:
    return parse_duration(duration_text(report))


def pdf_pages(report: Column | str) -> Column:
    """The integer on the first ``Pages:`` line of a PDF report."""
    r = _col(report)
    return F.when(r.rlike(r"(?md)^Pages: +\d+$"), F.regexp_extract(r, r"(?md)^Pages: +(\d+)$", 1).try_cast("long"))


def tiff_pages(report: Column | str) -> Column:
    """Pages of a TIFF: the last ``Page Number`` plus one for multi-page files, else one."""
    r = _col(report)
    numbers = F.regexp_extract_all(r, F.lit(r"\bPage Number: (\d+)"), 1)
    last = F.try_element_at(numbers, F.lit(-1)).try_cast("long")
    return F.when(r.isNull(), F.lit(None).cast("long")).when(
        r.contains("Subfile Type: multi-page document"), last + 1
    ).otherwise(F.lit(1).cast("long"))


def report_measures() -> tuple[Column, Column]:
    """Number of pages and duration of a stored file, read from its media report."""
    ext = extension("path")
    r = F.col("media_report")
    pages = F.when(ext == "pdf", pdf_pages(r)).when(ext == "tif", tiff_pages(r))
    duration = F.when(ext.isin(*AUDIO_VIDEO), report_duration(r))
    return pages.cast("long").alias("number_of_pages"), duration.cast("double").alias("duration")


def measure_from_reports(files: DataFrame) -> DataFrame:
    """``file_id, number_of_pages, duration`` read from each file's media report."""
    return files.select("file_id", *report_measures())


def measure_listing(listing: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The listing with a struct ``file``: what is stored of each response and how large it is.

    ``file`` has ``path, media_type, byte_size, number_of_pages, duration``; see ``find_stored``.
    """
    return find_stored(listing, files, folder, F.struct("path", media_type("path").alias("media_type"), "byte_size", *report_measures()))


def find_stored(listing: DataFrame, files: DataFrame, folder: str, file: Column) -> DataFrame:
    """The listing with a column ``file``, computed from the stored file of each response.

    A response's file is stored as ``folder/YYYY/MM/<listing_id>.<extension>``,
    in any case, by its date of publication; of several the newest counts.
    ``file`` is null for a response without a stored file.
    """
    stored = (
        files.where(F.lower("path").startswith(f"{folder}/"))
        .groupBy(F.lower("path").alias("_path"))
        .agg(F.max_by(file, "file_id").alias("file"))
    )
    day = F.col("published")
    name = F.concat(F.col("listing_id").cast("string"), F.lit("."), F.substring_index("download_url", ".", -1))
    path = F.lower(F.concat_ws("/", F.lit(folder), F.substring(day, 1, 4), F.substring(day, 6, 2), name))
    has_path = day.isNotNull() & F.col("download_url").isNotNull()
    return listing.withColumn("_path", F.when(has_path, path)).join(stored, "_path", "left").drop("_path")


def document_texts(listing: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The extracted text of each listed response's stored file, unchanged, titled and tagged for readers.

    Responses whose file is missing or has no extracted text are left out.
    """
    found = find_stored(listing, files, folder, F.struct("extracted_text")).where("file.extracted_text is not null")
    return found.select(
        F.col("listing_id").alias("id"),
        F.concat_ws(": ", "identifier", squish(F.col("abstract"))).alias("title"),
        F.col("download_url").alias("url"),
        F.concat_ws(", ", "organization", F.substring("published", 1, 4)).alias("tags"),
        F.col("file.extracted_text").alias("text"),
    )


def listing_measures(measured: DataFrame) -> DataFrame:
    """Per response the measures of its stored file, and whether the published size and pages are wrong."""

    def differs(column: str) -> Column:
        return F.coalesce(F.col(column) != F.col(f"file.{column}"), F.lit(False))

    return measured.select(
        "listing_id",
        F.col("file").isNotNull().alias("stored"),
        "file.media_type",
        "file.byte_size",
        "file.number_of_pages",
        "file.duration",
        differs("byte_size").alias("size_differs"),
        differs("number_of_pages").alias("pages_differ"),
    )


def listing_file_issues(measured: DataFrame) -> DataFrame:
    """Released files that aren't stored, and stored ones of unknown media type."""
    key = F.col("listing_id")
    missing = measured.where(F.col("file").isNull() & F.col("download_url").isNotNull())
    unknown = measured.where(F.col("file").isNotNull() & F.col("file.media_type").isNull())
    return issues(missing, "web_listing", key, "file_not_stored", "download_url", F.col("download_url"), None).unionByName(
        issues(unknown, "web_listing", key, "unknown_media_type", "path", F.col("file.path"), None)
    )


def parse_durations(files: DataFrame) -> DataFrame:
    """Duration in seconds of every audio or video file."""
    return files.where(extension("path").isin(*AUDIO_VIDEO)).select("file_id", report_duration("media_report").alias("duration"))


MIB = 1048576


def file_size_profile(files: DataFrame, threshold: int = V.LARGE_FILE_BYTES, bin_bytes: int = MIB) -> DataFrame:
    """Histogram of file sizes in 1 MiB bins, with the share of files and bytes above ``threshold``.

    The shares come from the bins themselves: a bin lies wholly above or below
    the threshold when the threshold is a multiple of the bin width, otherwise
    the large-file sums ride along as extra per-bin sums. One aggregation.
    """
    size = F.col("byte_size")
    large = size > F.lit(threshold)
    per_bin = files.groupBy(F.floor(size / F.lit(bin_bytes)).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(size).cast("long").alias("bytes"),
        F.count_if(large).alias("_large_files"),
        F.coalesce(F.sum(F.when(large, size)), F.lit(0)).cast("long").alias("_large_bytes"),
    )
    # one row per MiB of the largest file: the totals are a bounded window
    w = Window.partitionBy(F.lit(0))
    return per_bin.select(
        "bin",
        "files",
        "bytes",
        (F.sum("_large_files").over(w) / F.sum("files").over(w)).alias("share_files_large"),
        (F.sum("_large_bytes").over(w) / F.sum("bytes").over(w)).alias("share_bytes_large"),
    )


def size_quantiles(files: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``byte_size`` (Greenwald-Khanna sketches merged across tasks).

    With ``accuracy`` A the rank error is at most ``1/A`` of the row count.
    """
    agg = files.agg(F.percentile_approx("byte_size", list(qs), accuracy).alias("_v"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(F.inline(zipped)).select(F.col("q").cast("double"), F.col("value").cast("long"))


def scan_text_length(text: Column, removals: list[Column | str]) -> Column:
    """Length of the text after collapsing white space, removing each pattern in turn and squishing."""
    t = F.regexp_replace(text, r"(?U)\s+", " ")
    for pattern in removals:
        t = F.regexp_replace(t, pattern, F.lit(""))
    return F.length(F.trim(F.regexp_replace(t, r"(?U)\s+", " ")))


# Boilerplate removed from BC release text before judging whether it is a scan:
# section citations, then page labels and bare numbers.
BC_BOILERPLATE = [r"\b[Ss]\.? ?\d+\b,*", r"\b(?:Page:? )?\d+\b"]
# Boilerplate removed from NL release text: identifier shapes, then page labels and numbers.
NL_BOILERPLATE = [r"\b[A-Z]+-\d+-\d+\b", r"\b(?:Page )?\d+\b"]


def flag_scanned(pdfs: DataFrame, limit: int = V.SCAN_TEXT_LIMIT, keep: Sequence[str] = ("file_id", "path")) -> DataFrame:
    """Flag PDFs whose text, without boilerplate, has at most ``limit`` characters.

    ``pdfs`` has ``path``, ``extracted_text``, the ``keep`` columns, an optional
    ``identifier`` (the owning record's identifier, removed first) and an optional
    ``flag``: a decision made earlier, which is kept without testing the text.
    Sources are told apart by the path's first folder.
    """
    source = F.lower(F.substring_index(F.col("path"), "/", 1))
    flag = F.col("flag") if "flag" in pdfs.columns else F.lit(None).cast("boolean")
    text = F.when(flag.isNull(), F.col("extracted_text"))
    ident = F.col("identifier") if "identifier" in pdfs.columns else F.lit(None).cast("string")
    own_id = F.when(ident.isNotNull(), F.concat(F.lit("\\b\\Q"), F.replace(ident, F.lit("\\E"), F.lit("")), F.lit("\\E\\b")))
    bc_len = scan_text_length(text, [F.coalesce(own_id, F.lit("(?!)")), *[F.lit(p) for p in BC_BOILERPLATE]])
    nl_len = scan_text_length(text, [F.lit(p) for p in NL_BOILERPLATE])
    length = F.when(source == "bc", bc_len).otherwise(nl_len)
    # the length is computed in its own projection and then compared, so the
    # regular expressions run once per row
    measured = pdfs.select(*keep, flag.alias("_flag"), length.alias("text_length"))
    return measured.withColumn("needs_ocr", F.coalesce("_flag", F.col("text_length") <= F.lit(limit))).drop("_flag")
