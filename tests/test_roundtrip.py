"""Extractors read back exactly what a page built from known rows shows."""

from __future__ import annotations

import datetime
import html
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from foilake.operators import pages

TEXT = st.text(alphabet="abcXYZ &<>\"'.\n\t é", max_size=30)
ROW = st.tuples(
    st.integers(min_value=1, max_value=10**9),
    st.from_regex(r"\A[A-Z]{3}-\d{4}-\d{5}\Z"),
    TEXT,
    st.dates(min_value=datetime.date(2000, 1, 1), max_value=datetime.date(2030, 12, 31)),
    TEXT,
)


def squish(text: str) -> str:
    return " ".join(text.split())


def render(rows) -> str:
    body = "".join(
        f'<tr><td><a href="https://h/foi/recorduid:{rid}">FOI Request - {html.escape(ident)}</a></td>'
        f"<td>{html.escape(abstract)}</td><td>{d.strftime('%B')} {d.day}, {d.year}</td><td>{html.escape(org)}</td></tr>"
        for rid, ident, abstract, d, org in rows
    )
    return f'<html><body><table class="results"><tr><th>Title</th></tr>{body}</table></body></html>'


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=6))
def test_listing_rows_round_trip(spark, rows):
    df = spark.createDataFrame([(1, "https://h/foi/list?start=0", render(rows))], "page_id bigint, url string, html string")
    got = [
        (r.position, r.id, r.identifier, r.title, r.abstract, r.date, r.organization)
        for r in sorted(pages.extract_listing_rows(df).collect(), key=lambda r: r.position)
    ]
    want = [
        (pos, str(rid), ident, f"FOI Request - {ident}", re.sub(r"\.\.\.\Z", "", squish(abstract)), d.isoformat(), squish(org))
        for pos, (rid, ident, abstract, d, org) in enumerate(rows, start=1)
    ]
    assert got == want


NAMES = st.sampled_from(["Finance", "Health  Canada", "Port of X", "Parks", " Parks ", "Office\nof Y"])
APPLIED = st.sampled_from(["", "  ", "Finance Dept", "Health", "Parks & Rec", "Y <office>"])


def render_titles(rows) -> str:
    body = "".join(
        f"<tr><td>{i}</td><td>{html.escape(legal)}</td><td>-</td><td>{html.escape(applied)}</td></tr>" for i, (legal, applied) in enumerate(rows)
    )
    return f"<html><body><table><tr><th>n</th><th>Legal</th><th>x</th><th>Applied</th></tr>{body}</table></body></html>"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, APPLIED), max_size=10), st.lists(st.tuples(NAMES, APPLIED), max_size=3))
def test_title_aliases_round_trip(spark, rows, older_rows):
    url = "https://directory.example.ca/titles"
    fetched = [
        (1, url, render_titles(older_rows), datetime.datetime(2020, 1, 1)),
        (2, url, render_titles(rows), datetime.datetime(2021, 1, 1)),
        (3, "https://directory.example.ca/other", render_titles([("Finance", "Elsewhere")]), datetime.datetime(2022, 1, 1)),
    ]
    df = spark.createDataFrame(fetched, "page_id bigint, url string, html string, fetched_at timestamp")
    got = sorted((r.legal_title, r.applied_title) for r in pages.extract_title_aliases(df, url).collect())
    want: dict[str, str] = {}
    for legal, applied in rows:
        if squish(applied) and squish(legal) not in want:
            want[squish(legal)] = squish(applied)
    assert got == sorted(want.items())


CONTACT = st.tuples(TEXT, st.from_regex(r"\A[A-Za-z0-9._]{1,8}@[A-Za-z]{1,6}\.(ca|CA)\Z"), st.booleans())


def render_contacts(rows) -> str:
    blocks = []
    for name, email, with_web_link in rows:
        web = '<a href="https://example.ca/office">office</a> ' if with_web_link else ""
        blocks.append(f'<p><strong>{html.escape(name)}</strong><br>{web}<a href="mailto:{html.escape(email, quote=True)}">write</a></p>')
    return f"<html><body><div>{''.join(blocks)}</div></body></html>"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CONTACT, max_size=8))
def test_contacts_round_trip(spark, rows):
    url = "https://directory.example.ca/coordinators"
    df = spark.createDataFrame([(1, url, render_contacts(rows), datetime.datetime(2021, 1, 1))], "page_id bigint, url string, html string, fetched_at timestamp")
    got = sorted((r.position, r.name, r.email) for r in pages.extract_contacts(df, url).collect())
    assert got == [(pos, squish(name), email.lower()) for pos, (name, email, _) in enumerate(rows, start=1)]
