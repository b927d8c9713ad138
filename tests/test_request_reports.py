"""Backlogs, fees, unpublished numbers and exported texts, on small made-up records."""

from __future__ import annotations

import csv
import glob
import uuid
from decimal import Decimal

from foilake.operators import reports
from foilake.plans.files import write_document_texts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backlog_of_each_month(spark):
    records = [
        ("a", "2014-01-10", "2014-03-05"),
        ("a", "2014-01-31", "2014-01-31"),
        ("a", "2014-03-01", "2014-05-02"),
        ("a", "2014-03-09", "2014-03-01"),  # decided before it was received
        ("a", "soon", "2015-01-01"),
        ("a", None, None),
        ("b", "2014-02-01", "2014-02-01"),
    ]
    found = reports.open_requests_by_month(spark.createDataFrame(records, "division_id string, date_accepted string, date string"))
    assert rows(found) == [
        ("a", "2014-01", 2, 1, 1, 21),
        ("a", "2014-02", 0, 0, 1, 49),
        ("a", "2014-03", 1, 1, 1, 30),
        ("a", "2014-04", 0, 0, 1, 60),
        ("a", "2014-05", 0, 1, 0, None),
        ("b", "2014-02", 1, 1, 0, None),
    ]


def test_fees_count_only_as_exact_amounts(spark):
    records = [
        ("a", "2014-05", "5.00", "0.10", None, None),
        ("a", "2014", "0.00", None, "2.50", "1e3"),
        ("a", "2014-01-01", "5", "free", " 1.00", ""),
        ("a", "May 2014", None, "12345678901234567890.25", None, "7.00"),
    ]
    found = reports.fees_by_year(spark.createDataFrame(records, "division_id string, date string, application_fee string, processing_fee string, waived_fees string, unpaid_fees string"))
    assert {r.year: tuple(r)[2:] for r in found.collect()} == {
        2014: (3, 1, Decimal("5.00"), Decimal("0.10"), Decimal("2.50"), Decimal("0.00")),
        None: (1, 1, Decimal("0.00"), Decimal("12345678901234567890.25"), Decimal("0.00"), Decimal("7.00")),
    }


def test_gaps_in_series_of_numbers(spark):
    published = ["AG-2015-00003", " AG-2015-00003 ", "AG-2015-00004", "AG-2015-00007", "AG-2016-00001", "AP-2015-00000", "ag-2015-00009", "AG-2015-000010", "AG-2015-00009\n", None]
    requests = spark.createDataFrame([("a", i) for i in published] + [("b", "AG-2015-00002")], "division_id string, identifier string")
    assert rows(reports.missing_request_numbers(requests)) == [("a", "AG-2015", 1, 2, 2), ("a", "AG-2015", 5, 6, 2), ("b", "AG-2015", 1, 1, 1)]


def test_exported_texts_come_back_unchanged(spark, scratch_dir):
    texts = {1: ' Two\nlines, "quoted" \\ ', 2: "", 3: 'ends in \\"', 4: "x" * 200_000}
    frame = spark.createDataFrame([(i, "t", None, "a, b", text) for i, text in texts.items()], "id long, title string, url string, tags string, text string")
    path = f"{scratch_dir}/texts-{uuid.uuid4().hex}"
    write_document_texts(frame, path)
    csv.field_size_limit(1_000_000)
    found = {}
    for name in glob.glob(f"{path}/*.csv"):
        with open(name, encoding="utf-8", newline="") as f:
            found |= {int(r["id"]): r["text"] for r in csv.DictReader(f)}
    assert found == texts
