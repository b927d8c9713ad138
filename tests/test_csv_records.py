"""CSV records read in many parts against Python's reader, on small made-up files."""

from __future__ import annotations

import csv
import io
import random
import uuid

import pytest

from foilake.plans.csv_feeds import load_csv_feeds, malformed_record_issues
from foilake.sources.csv_records import load_csv


def made_up_file(seed: int, breaks: str) -> str:
    rnd = random.Random(seed)
    pieces = ["a", "é", ",", '"', "\n", "\r\n", " ", "€", "b c", "\\", "'"]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=breaks)
    writer.writerow(["id", "na,me", "note"])
    for i in range(120):
        row = [str(i), "".join(rnd.choices(pieces, k=rnd.choice([0, 1, 3, 30]))), rnd.choice(["", "x", "two\nlines"])]
        writer.writerow(row + ["more"] * (i % 11 == 0) if i % 13 else row[:2])
        if i % 17 == 0:
            out.write(breaks)
    return out.getvalue()


def numbered(text: str) -> list[tuple]:
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return [(n, len(r) != 3, *([c or None for c in r] if len(r) == 3 else [None] * 3)) for n, r in enumerate(rows[1:], start=2)]


@pytest.mark.parametrize(("encoding", "breaks"), [("UTF-8", "\n"), ("windows-1252", "\r\n")])
def test_records_have_the_same_numbers_in_one_part_and_in_many(spark, tmp_path, encoding, breaks):
    texts = {f"f{i}.csv": made_up_file(i, breaks) for i in range(2)} | {"header only.csv": f"id,\"na,me\",note{breaks}", "empty.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "700"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = load_csv(spark, {"x": (str(tmp_path), encoding)}, ["id", "na,me", "note"]).collect()
            for name, text in texts.items():
                rows = sorted((r.record_no, r.malformed, r["id"], r["na,me"], r.note) for r in found if r.path.endswith(name.replace(" ", "%20")))
                assert rows == (numbered(text) if text else []), (name, size)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_feeds_with_other_column_orders_and_their_malformed_records(spark, scratch_dir):
    root = f"{scratch_dir}/feeds-{uuid.uuid4().hex}"
    for name, text in {"one": 'summary,request_number\n"a\nb",1\nonly\n', "two": "request_number,pages\n2,5\n"}.items():
        spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(f"{root}/{name}")
    loaded = load_csv_feeds(spark, {"x": (f"{root}/one", "UTF-8"), "y": (f"{root}/two", "UTF-8")}, ["request_number", "summary"])
    assert sorted((r.feed, r.record_no, r.malformed, r.request_number, r.summary) for r in loaded.collect()) == [("x", 2, False, "1", "a\nb"), ("x", 3, True, None, None), ("y", 2, False, "2", None)]
    issue = malformed_record_issues(loaded).collect()
    assert [(r.source, r.record_key.rsplit(":", 1)[1], r.observed) for r in issue] == [("x", "3", "only")]
