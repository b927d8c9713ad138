"""Feed templates: map each raw feed layout to the canonical request record.

A preset is a function ``raw -> (records, issues)``. ``records`` holds the
canonical fields the feed provides (others null), the raw ``outcome`` text as
``decision_text`` and the lineage columns ``row_id, feed, file_name, line_no``.
Rows whose numbers or identifiers do not parse are left out of ``records`` and
reported in ``issues`` with their file and record number; a failed parse
never passes as a null.

The template order of each preset (``TEMPLATE_FIELDS``) is the column order of
its published CSV copy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.text import blank_to_null, map_vocabulary
from foilake.functions.values import (
    digits_to_long,
    integer_is_bad,
    money_is_bad,
    parse_date,
    parse_integer,
    parse_money,
    year_month,
    year_month_from_label,
)
from foilake.operators.feeds import english_half, flags_to_label, ORGANIZATION_SEPARATOR, repair_shifted_pages, several_flags_issues
from foilake.operators.issues import issues, row_key, union_issues
from foilake.functions.text import in_vocabulary

LINEAGE = ("row_id", "feed", "file_name", "line_no")

CANONICAL_FIELDS = (
    "division_id",
    "identifier",
    "alternate_identifier",
    "position",
    "abstract",
    "organization",
    "classification",
    "applicant_type",
    "date_accepted",
    "application_fee",
    "processing_fee",
    "waived_fees",
    "unpaid_fees",
    "date",
    "decision",
    "url",
    "byte_size",
    "number_of_pages",
    "number_of_rows",
    "duration",
)

FIELD_TYPES = {
    "position": "bigint",
    "byte_size": "bigint",
    "number_of_pages": "bigint",
    "number_of_rows": "bigint",
    "duration": "double",
}

DOCUMENT_TYPE = (
    "array<struct<type:string,title:string,download_url:string,media_type:string,"
    "byte_size:bigint,number_of_pages:bigint,number_of_rows:bigint,duration:double>>"
)


def _typed(name: str, c: Column | None) -> Column:
    t = FIELD_TYPES.get(name, "string")
    return (F.lit(None) if c is None else c).cast(t).alias(name)


def canonical(raw: DataFrame, fields: Mapping[str, Column], decision_text: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One ``select`` building every canonical field (missing ones null) plus lineage and the ``carry`` columns."""
    cols = [F.col(c) for c in (*LINEAGE, *carry) if c in raw.columns]
    cols += [_typed(name, fields.get(name)) for name in CANONICAL_FIELDS]
    cols.append(fields.get("documents", F.lit(None)).cast(DOCUMENT_TYPE).alias("documents"))
    cols.append((F.lit(None) if decision_text is None else decision_text).cast("string").alias("decision_text"))
    return raw.select(*cols)


def split_unparsed(df: DataFrame, checks: Mapping[str, Column], source: str) -> tuple[DataFrame, DataFrame]:
    """Rows that fail any check are removed and reported, one issue per failing field.

    ``checks`` maps a raw column name to a Column that is true when its text
    cannot be parsed.
    """
    if not checks:
        return df, df.limit(0).transform(lambda d: issues(d, source, None, "unparsed_number"))
    bad_fields = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()]))
    marked = df.withColumn("_bad", bad_fields)
    good = marked.where(F.size("_bad") == 0).drop("_bad")
    bad = marked.where(F.size("_bad") > 0).withColumn("_field", F.explode("_bad"))
    observed = F.lit(None).cast("string")
    for name in checks:
        observed = F.when(F.col("_field") == name, F.col(name).cast("string")).otherwise(observed)
    problems = issues(
        bad,
        source,
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")),
        "unparsed_value",
        F.col("_field"),
        observed,
        None,
    )
    return good, problems


@dataclass(frozen=True)
class Template:
    """How one source's raw columns become canonical fields; ``checks`` are true where a column's text can't be parsed."""

    source: str
    fields: Mapping[str, Column]
    decision_text: Column | None = None
    checks: Mapping[str, Column] = field(default_factory=dict)

    def apply(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Canonical records of the rows that parse, and the problems of the others."""
        good, problems = split_unparsed(raw, self.checks, self.source)
        return canonical(good, self.fields, self.decision_text), problems

    def record(self) -> Column:
        """The same for one row: all canonical fields, and a list of problems, which is empty if everything parses."""
        faults = [F.when(F.coalesce(bad, F.lit(False)), _problem("unparsed_value", name, F.col(name))) for name, bad in self.checks.items()]
        return F.struct(
            F.lit(self.source).alias("source"),
            *[_typed(name, self.fields.get(name)) for name in CANONICAL_FIELDS],
            (F.lit(None) if self.decision_text is None else self.decision_text).cast("string").alias("decision_text"),
            (F.array_compact(F.array(*faults)) if faults else F.array()).cast(PROBLEMS).alias("problems"),
        )


PROBLEMS = "array<struct<rule:string,field:string,observed:string,expected:string>>"


def _problem(rule: str, name: str, observed: Column, expected: Column | None = None) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("field"), observed.cast("string").alias("observed"), (F.lit(None) if expected is None else expected).cast("string").alias("expected"))


def _trim(c: str) -> Column:
    return F.trim(F.col(c))


# --- presets ---------------------------------------------------------------


def calgary_template() -> Template:
    """Calgary: the identifier's letter gives the class; two date columns with two and three formats."""
    ident = _trim("request_number")
    shape = r"\A\d{4}-([A-Za-z])-(\d{4})(?:-\d{3})?\z"
    letter = F.regexp_extract(ident, shape, 1)
    klass = (
        F.when(letter.isin("B", "F"), F.lit("consult"))
        .when(letter.isin("C", "P"), F.lit("personal"))
        .when(letter == "G", F.lit("general"))
    )
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["calgary"]),
        "identifier": ident,
        "abstract": F.col("summary"),
        "position": digits_to_long(F.nullif(F.regexp_extract(ident, shape, 2), F.lit(""))),
        "classification": klass,
        "applicant_type": map_vocabulary("applicant", V.APPLICANT_TYPES),
        "date_accepted": parse_date("received", ["yyyy-M-d", "M-d-yyyy"], serial=False),
        "date": parse_date("completed", ["yyyy-M-d", "M-d-yyyy", "yyyy-MMdd"], serial=False),
    }
    return Template("calgary", fields, F.col("outcome"))


def normalize_calgary(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and problems of the feed by ``calgary_template``."""
    return calgary_template().apply(raw)


def edmonton_template() -> Template:
    """Edmonton: month-name dates and an identifier with an optional continuation suffix; no decision."""
    ident = _trim("request_number")
    shape = r"\A\d{4}-(\d{4})(?:-\d{3})?\z"
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["edmonton"]),
        "identifier": ident,
        "position": digits_to_long(F.nullif(F.regexp_extract(ident, shape, 1), F.lit(""))),
        "abstract": F.col("summary"),
        "classification": map_vocabulary("request_class", V.CLASSIFICATIONS),
        "date_accepted": parse_date("received", ["MMMM d yyyy"], serial=False),
        "date": parse_date("completed", ["MMMM d yyyy"], serial=False),
    }
    return Template("edmonton", fields, None)


def normalize_edmonton(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and problems of the feed by ``edmonton_template``."""
    return edmonton_template().apply(raw)


def nl_date() -> Column:
    """``YYYY-MM`` from the year and month columns, else from the ``yy-Mon`` label."""
    month = F.col("month")
    padded = F.when(F.length(month) == 1, F.concat(F.lit("0"), month)).otherwise(month)
    from_numbers = F.when(F.col("year").isNotNull() & month.isNotNull(), F.concat(F.col("year"), F.lit("-"), padded))
    return F.coalesce(from_numbers, year_month_from_label("month_name"))


def nl_template() -> Template:
    """Newfoundland and Labrador: two fees, a month period and a page count."""
    ident = _trim("request_number")
    checks = {
        "application_fee": money_is_bad("application_fee"),
        "processing_fee": money_is_bad("processing_fee"),
        "pages": integer_is_bad("pages"),
    }
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["nl"]),
        "identifier": ident,
        "position": digits_to_long(F.nullif(F.regexp_extract(ident, r"\A[^/]*/(\d+)/", 1), F.lit(""))),
        "abstract": F.col("summary"),
        "organization": F.col("organization"),
        "application_fee": parse_money("application_fee"),
        "processing_fee": parse_money("processing_fee"),
        "date": nl_date(),
        "number_of_pages": parse_integer("pages"),
    }
    return Template("nl", fields, F.col("outcome"), checks)


def normalize_nl(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and problems of the feed by ``nl_template``."""
    return nl_template().apply(raw)


def burlington_template() -> Template:
    """Burlington: no identifier or abstract; the record number is the position and the year the date."""
    checks = {"request_number": integer_is_bad("request_number", sentinels=())}
    year = _trim("year")
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["burlington"]),
        "position": parse_integer("request_number", sentinels=()),
        "organization": F.col("organization"),
        "classification": map_vocabulary("request_class", V.CLASSIFICATIONS),
        "applicant_type": map_vocabulary("applicant", V.APPLICANT_TYPES),
        "date": F.when(year.rlike(r"\A\d{4}\z"), year),
    }
    return Template("burlington", fields, F.col("outcome"), checks)


def normalize_burlington(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and problems of the feed by ``burlington_template``."""
    return burlington_template().apply(raw)


def sudbury_template() -> Template:
    """Greater Sudbury: compact identifier, four fees and a decision from five indicator flags (see ``flags_to_label``)."""
    checks = {c: money_is_bad(c) for c in ("application_fee", "processing_fee", "waived_fee", "unpaid_fee")}
    ident = F.regexp_replace(F.col("request_number"), " ", "")
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["sudbury"]),
        "identifier": ident,
        "position": digits_to_long(F.nullif(F.regexp_extract(ident, r"-(\d+)\z", 1), F.lit(""))),
        "abstract": F.col("summary"),
        "organization": F.col("organization"),
        "classification": F.trim(F.lower(F.col("request_class"))),
        "applicant_type": map_vocabulary("applicant", V.APPLICANT_TYPES),
        "date_accepted": parse_date("received", ["M/d/yyyy"], serial=False),
        "application_fee": parse_money("application_fee"),
        "processing_fee": parse_money("processing_fee"),
        "waived_fees": parse_money("waived_fee"),
        "unpaid_fees": parse_money("unpaid_fee"),
        "date": parse_date("completed", ["M/d/yyyy", "M/ddyyyy", "d/M/yyyy"], serial=False),
    }
    return Template("sudbury", fields, F.col("flag_name"), checks)


def normalize_sudbury(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and problems by ``sudbury_template``, with the decision that the flags name and whether several are set."""
    template = sudbury_template()
    good, problems = split_unparsed(raw, template.checks, template.source)
    labelled = flags_to_label(good)
    names = F.create_map(*[F.lit(x) for pair in zip(V.SUDBURY_FLAGS, V.SUDBURY_FLAG_DECISIONS) for x in pair])
    out = canonical(labelled, template.fields, template.decision_text, carry=("flag_name", "set_count"))
    out = out.withColumns({"flag_decision": F.try_element_at(names, F.col("flag_name")), "several_flags": F.col("set_count") > 1})
    return out.drop("flag_name", "set_count"), union_issues(problems, several_flags_issues(labelled, "sudbury"))


def toronto_template() -> Template:
    """Toronto: dates in three text formats or spreadsheet serials, and released page counts."""
    checks = {"pages": integer_is_bad("pages")}
    ident = blank_to_null(_trim("request_number"))
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["toronto"]),
        "identifier": ident,
        "position": F.when(ident.isNotNull(), digits_to_long(F.nullif(F.regexp_extract(ident, r"(\d{5})\z", 1), F.lit("")))),
        "abstract": F.col("summary"),
        "classification": map_vocabulary("request_class", V.CLASSIFICATIONS),
        "applicant_type": map_vocabulary("applicant", V.APPLICANT_TYPES),
        "date_accepted": parse_date("received", ["yyyy-M-d", "MMMM d, yyyy"]),
        "date": parse_date("completed", ["d-M-yyyy", "yyyy-M-d", "MMMM d, yyyy"]),
        "number_of_pages": parse_integer("pages"),
    }
    return Template("toronto", fields, F.col("outcome"), checks)


def normalize_toronto(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and problems of the feed by ``toronto_template``."""
    return toronto_template().apply(raw)


def waterloo_template() -> Template:
    """Waterloo Region: an integer identifier whose last three digits are the position; no date."""
    ident = _trim("request_number")
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["waterloo"]),
        "identifier": ident,
        "position": digits_to_long(F.nullif(F.regexp_extract(ident, r"(\d{1,3})\z", 1), F.lit(""))),
        "classification": map_vocabulary("request_class", V.CLASSIFICATIONS),
        "applicant_type": map_vocabulary("applicant", V.APPLICANT_TYPES),
        "abstract": F.col("summary"),
    }
    return Template("waterloo", fields, F.col("outcome"))


def normalize_waterloo(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and problems of the feed by ``waterloo_template``."""
    out, problems = waterloo_template().apply(raw)
    return out.withColumn("identifier_number", digits_to_long(F.col("identifier"))), problems


def repair_swapped_columns(df: DataFrame, rows: Column | None = None) -> DataFrame:
    """Swap the French abstract and the outcome when the abstract, up to its first ' / ', is a known disposition; only in ``rows`` if given."""
    swapped = F.coalesce(in_vocabulary(english_half(F.col("summary_fr"), " / ")), F.lit(False))
    swapped = swapped if rows is None else rows & swapped
    return df.withColumns(
        {
            "summary_fr": F.when(swapped, F.col("outcome")).otherwise(F.col("summary_fr")),
            "outcome": F.when(swapped, F.col("summary_fr")).otherwise(F.col("outcome")),
            "swapped": swapped,
        }
    )


def federal_template(nil_feed: str = "federal_nil") -> Template:
    """Federal requests and nil reports, after their columns were repaired: English halves kept.

    Month 0 becomes January; the abstract is the English summary, else the French.
    """
    is_nil = F.col("feed") == nil_feed
    checks = {
        "year": ~F.coalesce(F.col("year").rlike(r"\A\d+\z"), F.lit(False)),
        "month": ~F.coalesce(F.col("month").rlike(r"\A\d+\z"), F.lit(False)),
        "pages": ~is_nil & integer_is_bad("pages", sentinels=()),
    }
    fields = {
        "division_id": F.lit(V.DIVISION_IDS["federal"]),
        "identifier": F.when(~is_nil, F.col("request_number")),
        "organization": english_half(F.col("organization"), ORGANIZATION_SEPARATOR),
        "date": year_month(F.col("year"), F.col("month"), raise_zero=True),
        "abstract": F.when(~is_nil, F.coalesce(F.col("summary"), F.col("summary_fr"))),
        "number_of_pages": F.when(~is_nil, parse_integer("pages", sentinels=())),
    }
    return Template("federal", fields, F.when(~is_nil, english_half(F.col("outcome"), " / ")), checks)


def normalize_federal(raw: DataFrame, nil_feed: str = "federal_nil") -> tuple[DataFrame, DataFrame]:
    """Records and problems by ``federal_template``, with swapped and shifted columns repaired first."""
    return federal_template(nil_feed).apply(repair_shifted_pages(repair_swapped_columns(raw)))


PRESETS: dict[str, Callable[[DataFrame], tuple[DataFrame, DataFrame]]] = {
    "federal": normalize_federal,
    "calgary": normalize_calgary,
    "edmonton": normalize_edmonton,
    "nl": normalize_nl,
    "burlington": normalize_burlington,
    "sudbury": normalize_sudbury,
    "toronto": normalize_toronto,
    "waterloo": normalize_waterloo,
}

TEMPLATES: dict[str, Callable[[], Template]] = {
    "federal": federal_template,
    "calgary": calgary_template,
    "edmonton": edmonton_template,
    "nl": nl_template,
    "burlington": burlington_template,
    "sudbury": sudbury_template,
    "toronto": toronto_template,
    "waterloo": waterloo_template,
}

# Raw feeds each preset reads.
PRESET_FEEDS = {
    "federal": ("federal", "federal_nil"),
    "calgary": ("calgary",),
    "edmonton": ("edmonton",),
    "nl": ("nl",),
    "burlington": ("burlington",),
    "sudbury": ("sudbury",),
    "toronto": ("toronto",),
    "waterloo": ("waterloo",),
}

# Fields of each source's template, in template order: the published CSV columns.
TEMPLATE_FIELDS = {
    "federal": ("division_id", "identifier", "organization", "date", "abstract", "decision", "number_of_pages"),
    "calgary": ("division_id", "identifier", "abstract", "position", "classification", "applicant_type", "date_accepted", "date", "decision"),
    "edmonton": ("division_id", "identifier", "position", "abstract", "classification", "date_accepted", "date"),
    "bc": ("division_id", "identifier", "alternate_identifier", "position", "abstract", "organization", "applicant_type", "processing_fee", "date", "url", "byte_size", "number_of_pages", "number_of_rows", "duration"),
    "nl": ("division_id", "identifier", "position", "abstract", "organization", "application_fee", "processing_fee", "date", "decision", "number_of_pages"),
    "halifax": ("division_id", "identifier", "position", "abstract", "date", "decision", "number_of_pages"),
    "burlington": ("division_id", "position", "organization", "classification", "applicant_type", "date", "decision"),
    "sudbury": ("division_id", "identifier", "position", "abstract", "organization", "classification", "applicant_type", "date_accepted", "application_fee", "processing_fee", "waived_fees", "unpaid_fees", "date", "decision"),
    "markham": ("division_id", "identifier", "position", "abstract", "date"),
    "ottawa": ("division_id", "identifier", "position", "abstract", "date"),
    "toronto": ("division_id", "identifier", "position", "abstract", "classification", "applicant_type", "date_accepted", "date", "decision", "number_of_pages"),
    "waterloo": ("division_id", "identifier", "position", "classification", "applicant_type", "abstract", "decision"),
}


def apply_templates(raw: DataFrame) -> DataFrame:
    """Every row of the known feeds through its own template, in one pass.

    Lineage, ``source``, the canonical fields, ``decision_text``, ``problems`` and
    ``readable``: false for a row with a value that doesn't parse, which is no record.
    Few steps follow the large expression, since each of them analyses it again.
    """
    known = raw.where(F.col("feed").isin([feed for feeds in PRESET_FEEDS.values() for feed in feeds]))
    federal = F.col("feed").isin(*PRESET_FEEDS["federal"])
    ready = flags_to_label(repair_shifted_pages(repair_swapped_columns(known, federal), federal))
    record = F
    for name, template in TEMPLATES.items():
        record = record.when(F.col("feed").isin(*PRESET_FEEDS[name]), template().record())
    flags = F.array_join(F.transform("flags", lambda x: F.coalesce(x, F.lit(""))), ",")
    several = F.when((F.col("feed") == "sudbury") & (F.col("set_count") > 1), F.array(_problem("several_flags", "flags", flags, F.col("flag_name"))).cast(PROBLEMS))
    readable = F.size("_record.problems") == 0
    return ready.select(*LINEAGE, several.alias("_several"), record.alias("_record")).select(
        *LINEAGE,
        *[F.col(f"_record.{c}") for c in ("source", *CANONICAL_FIELDS, "decision_text")],
        F.lit(None).cast(DOCUMENT_TYPE).alias("documents"),
        F.when(readable, F.coalesce("_several", "_record.problems")).otherwise(F.col("_record.problems")).alias("problems"),
        readable.alias("readable"),
        F.col("row_id").cast("string").alias("record_id"),
        row_key("file_name", "line_no").alias("place"),
    )
