"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from foilake.functions import text, values
from foilake.functions import vocabulary as V
from foilake.functions.urls import encode_query, escape_url
from foilake.operators import files
from foilake.operators.organizations import organization_match_key, parent_name


def one_col(spark, values_, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values_], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_outcome_classification(spark):
    cases = {
        "All disclosed": "all disclosed",
        "Divulgation complète": "all disclosed",
        "1_ALL_INFORMATION_DISCLOSED": "all disclosed",
        "Disclosed in part (s.19(1))": "disclosed in part",
        "Disclosed in part - no records exist": "disclosed in part",
        "Third party notice": "disclosed in part",
        "All excluded / Exemption totale": "nothing disclosed",
        "Does not exist": "nothing disclosed",
        "Correction made in part": "correction",
        "Transferred out in full": "discontinued",
        "In treatment": "in progress",
        "Handled informally": "treated informally",
        "=F16": None,
        "2015-03-04": None,
        "Closed": None,
        "": None,
        "Pending": None,
        None: None,
    }
    got = one_col(spark, list(cases), text.decision_of)
    assert got == list(cases.values())


def test_outcome_status(spark):
    out = one_col(spark, ["=F16", "Closed", "", "Pending", "All disclosed", None], lambda c: text.classify_outcome(c).getField("status"))
    assert out == ["invalid", "invalid", "invalid", "unrecognized", "valid", None]


def test_clean_outcome_removes_citations_then_parentheticals(spark):
    out = one_col(spark, ["Disclosed in part (s.19(1))", "ALL Disclosed (open", "Nothing—disclosed￼"], text.clean_outcome)
    assert out == ["disclosed in part", "all disclosed", "nothing disclosed"]


def test_squish_unicode_space(spark):
    out = one_col(spark, ["  a  b\n\tc  ", " ", None], text.squish)
    assert out == ["a b c", "", None]


def test_parse_date_formats_and_serials(spark):
    out = one_col(spark, ["40850.0", "3/4/2015", "13/4/2015", "soon", "  ", None], lambda c: values.parse_date(c, ["M/d/yyyy", "d/M/yyyy"]))
    assert out == ["2011-11-05", "2015-03-04", "2015-04-13", "soon", None, None]


def test_money_and_integers(spark):
    money = ["$5", " $-   ", "1,200.00", "5.005", "", None, "12.5"]
    assert one_col(spark, money, values.parse_money) == ["5.00", None, None, "5.01", None, None, "12.50"]
    assert one_col(spark, money, values.money_is_bad) == [False, False, True, False, False, False, False]
    ints = ["12.0", "EXCEL", "12.5", "", None, "007"]
    assert one_col(spark, ints, values.parse_integer) == [12, None, None, None, None, 7]
    assert one_col(spark, ints, values.integer_is_bad) == [False, False, True, False, False, False]


def test_year_month_from_label(spark):
    assert one_col(spark, ["15-Jan", "99-Dec", "x"], values.year_month_from_label) == ["2015-01", "2099-12", None]


def test_vocabulary_mapping(spark):
    out = one_col(spark, ["Law Firm", "Other", "Public", "Robot", " MEDIA ", None], lambda c: text.map_vocabulary(c, V.APPLICANT_TYPES))
    assert out == ["business", None, "public", "robot", "media", None]


def test_known_disposition(spark):
    out = one_col(spark, ["No records exist", "Disclosed in part (s. 19)", "Pending", "Released partially", None], text.in_vocabulary)
    assert out == [True, True, False, False, None]


def test_organization_key_and_parent(spark):
    out = one_col(spark, ["Port of Exampleton", "The Widget and Gadget Agency", "Office of the Clerk (CLK)"], organization_match_key)
    assert out == ["exampleton port authority", "widget gadget", "clerk"]
    parents = one_col(spark, ["Archives (formerly Records Office)", "Office (see Main Office)", "Plain"], parent_name)
    assert parents == ["Records Office", "Main Office", ""]


def test_query_encoding(spark):
    df = spark.createDataFrame([("a/b & c's", "x y")], "v string, raw string")
    got = df.select(encode_query({"req_sum": F.col("v"), "org": F.col("raw")}, raw_keys=("org",))).first()[0]
    assert got == "req_sum=a/b%20%26amp%3B%20c%26%23039%3Bs&org=x y"
    assert one_col(spark, ["http://x.org/a b/c?d=1&e=~"], escape_url) == ["http://x.org/a%20b/c?d=1&e=~"]


def test_durations_and_pages(spark):
    assert one_col(spark, ["1h 2mn", "3s 500ms", "5 weeks", "2d", None], files.parse_duration) == [3720.0, 3.5, 0.0, None, None]
    assert one_col(spark, ["Pages:   12\nx", "none", None], files.pdf_pages) == [12, None, None]
    tif = ["Subfile Type: multi-page document\nPage Number: 0-2\nPage Number: 1-2", "Image Width: 1", None]
    assert one_col(spark, tif, files.tiff_pages) == [2, 1, None]


def test_media_types(spark):
    assert one_col(spark, ["a/b.PDF", "x.tif", "y.zip", "noext"], files.media_type) == ["application/pdf", "image/tiff", None, None]
