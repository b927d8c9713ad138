"""Extraction from a table of fetched pages ``(page_id, url, fetched_at, html)``.

One Python stage (``mapInPandas``) parses each page and emits raw strings with
their position in the page; everything after that (squishing, dates, joins,
checks) is native Spark. Pages are filtered by URL before the Python stage so
the filter reaches the Parquet scan and only the needed pages cross to Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from foilake.functions import vocabulary as V
from foilake.functions.html import Element, parse
from foilake.functions.text import squish
from foilake.operators import records
from foilake.operators.issues import issues

Extractor = Callable[[int, str, Element], list[tuple]]


def extract(
    pages: DataFrame,
    extractor: Extractor,
    schema: str,
    text_filter: Callable[[str], str] | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Run ``extractor`` on every page; it returns output tuples (without ``page_id``) per page.

    Only ``page_id, url, html`` cross to Python, in Arrow batches. ``marker``
    is a regular expression that every page able to yield output contains; it
    is tested in the JVM so other pages never reach the parser.
    """
    if marker is not None:
        pages = pages.where(F.col("html").rlike(marker))
    full_schema = "page_id bigint, " + schema
    cols = _parse_datatype_string(full_schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
                text = text_filter(html) if text_filter else html
                for out in extractor(int(page_id), url, parse(text)):
                    rows.append((int(page_id), *out))
            yield pd.DataFrame.from_records(rows, columns=cols)

    return pages.select("page_id", "url", "html").mapInPandas(run, full_schema)


def latest_fetch(pages: DataFrame, url: str) -> DataFrame:
    """The latest fetch of one exact URL (greatest fetched_at, ties greatest page_id)."""
    one = pages.where(F.col("url") == url)
    return records.latest_version(one, ["url"], ["fetched_at", "page_id"])


# --- BC listing pages ----------------------------------------------------------


def _listing_rows(page_id: int, url: str, root: Element) -> list[tuple]:
    table = root.find("table", "results")
    if table is None:
        return []
    out = []
    rows = [tr for tr in table.elements() if tr.tag == "tr"]
    for pos, tr in enumerate(rows[1:], start=1):
        tds = tr.child_elements("td")
        if not tds:
            continue
        link = tds[0].find("a")
        href = link.get("href") if link is not None else None
        title = link.text() if link is not None else tds[0].text()
        cell = [td.text() for td in tds[1:4]] + [None] * (3 - len(tds[1:4]))
        out.append((pos, href, title, cell[0], cell[1], cell[2]))
    return out


def extract_listing_rows(pages: DataFrame) -> DataFrame:
    """BC result-list rows: record id, title, identifier, URL, abstract, date and ministry."""
    raw = extract(
        pages.where(F.col("url").contains("/foi/list")),
        _listing_rows,
        "position int, url string, title string, abstract string, date string, organization string",
    )
    title = squish("title")
    return raw.select(
        "page_id",
        "position",
        F.nullif(F.regexp_extract(F.col("url"), r"recorduid:(\d+)", 1), F.lit("")).alias("id"),
        title.alias("title"),
        F.nullif(F.regexp_extract(title, r"FOI Request - (.*)", 1), F.lit("")).alias("identifier"),
        "url",
        F.regexp_replace(squish("abstract"), r"\.\.\.\z", "").alias("abstract"),
        F.date_format(F.try_to_date(squish("date"), "MMMM d, yyyy"), "yyyy-MM-dd").alias("date"),
        squish("organization").alias("organization"),
    )


def _next_link(page_id: int, url: str, root: Element) -> list[tuple]:
    for a in root.elements():
        if a.tag == "a" and a.get("class") == "next":
            return [(url, a.get("href"))]
    return []


def extract_next_links(pages: DataFrame) -> DataFrame:
    """The next-page link of each fetched listing page, query string kept."""
    return extract(pages.where(F.col("url").contains("/foi/list")), _next_link, "url string, next_url string").where(
        F.col("next_url").isNotNull()
    )


# --- BC detail pages -------------------------------------------------------------


def _is_bold(e: Element) -> bool:
    return e.tag in ("b", "strong")


def _label(text: str) -> str:
    t = text.strip()
    return t[:-1].rstrip() if t.endswith(":") else t


def _bold_labels(page_id: int, url: str, root: Element) -> list[tuple]:
    return [(_label(e.text()),) for e in root.elements() if _is_bold(e)]


def _after(parent: Element, child: Element) -> str:
    """Text of ``parent`` that follows ``child``."""
    seen, parts = False, []
    for c in parent.children:
        if seen:
            parts.append(c if isinstance(c, str) else c.text())
        elif c is child:
            seen = True
    return "".join(parts)


def _detail(page_id: int, url: str, root: Element) -> list[tuple]:
    div = root.find("div", "result")
    labels: dict[str, str] = {}
    abstract = None
    lists: dict[str, list[tuple]] = {"letters": [], "notes": [], "files": []}
    if div is not None:
        for b in div.elements():
            if _is_bold(b) and b.parent is not None and b.parent.tag == "p":
                name = _label(b.text())
                if name not in labels:
                    labels[name] = re.sub(r"\A\s*:", "", _after(b.parent, b))
        kids = div.child_elements()
        paras = [e for e in kids if e.tag in ("p", "h4")]
        body = []
        first_p = next((i for i, e in enumerate(paras) if e.tag == "p"), None)
        if first_p is not None:
            for e in paras[first_p + 1 :]:
                if e.tag == "h4":
                    break
                body.append(e.text())
        abstract = "\n\n".join(" ".join(t.split()) for t in body)
        for i, e in enumerate(kids):
            if e.tag == "h4":
                name = " ".join(e.text().split()).lower()
                if name in lists:
                    ul = next((k for k in kids[i + 1 :] if k.tag in ("ul", "h4")), None)
                    if ul is not None and ul.tag == "ul":
                        for li in ul.child_elements("li"):
                            a = li.find("a")
                            title = a.text() if a is not None else None
                            href = a.get("href") if a is not None else None
                            rest = li.text(skip=lambda n: n is a).strip()
                            lists[name].append((title, href, rest))
    return [
        (
            url,
            labels.get("Applicant Type"),
            labels.get("Ministry"),
            labels.get("Fees paid by applicant"),
            labels.get("Publication Date"),
            abstract,
            lists["letters"],
            lists["notes"],
            lists["files"],
        )
    ]


ATTACHMENT_LIST = "array<struct<title:string,url:string,size_text:string>>"


def _detail_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains("/foi/recorduid:"))


def extract_detail_fields(pages: DataFrame) -> DataFrame:
    """BC detail pages: four labelled values, the abstract and the three attachment lists."""
    raw = extract(
        _detail_pages(pages),
        _detail,
        "url string, applicant_type string, organization string, processing_fee string, publication_date string, abstract string, "
        f"letters {ATTACHMENT_LIST}, notes {ATTACHMENT_LIST}, files {ATTACHMENT_LIST}",
    )
    return raw.select(
        "page_id",
        F.nullif(F.regexp_extract(F.col("url"), r"recorduid:(\d+)", 1), F.lit("")).alias("id"),
        squish("applicant_type").alias("applicant_type"),
        squish("organization").alias("organization"),
        F.regexp_replace(squish("processing_fee"), r"\A\$", "").alias("processing_fee"),
        F.date_format(F.try_to_date(squish("publication_date"), "MMMM d, yyyy"), "yyyy-MM-dd").alias("publication_date"),
        "abstract",
        "letters",
        "notes",
        "files",
        "url",
    )


def page_labels(pages: DataFrame) -> DataFrame:
    """``page_id, labels``: the bold labels of every BC detail page (trimmed, without a trailing colon)."""
    found = extract(_detail_pages(pages), _bold_labels, "label string")
    per_page = found.groupBy("page_id").agg(F.collect_set("label").alias("labels"))
    return _detail_pages(pages).select("page_id").join(per_page, "page_id", "left").select(
        "page_id", F.coalesce(F.col("labels"), F.array().cast("array<string>")).alias("labels")
    )


def check_label_sets(pages: DataFrame, required=V.BC_DETAIL_LABELS, allowed=V.BC_DETAIL_LABELS) -> DataFrame:
    """Pages missing a required label, with the missing and the unexpected labels, each sorted."""
    req = F.array(*[F.lit(x) for x in required])
    allow = F.array(*[F.lit(x) for x in allowed])
    labelled = page_labels(pages)
    out = labelled.select(
        "page_id",
        F.array_sort(F.array_distinct(F.array_except(req, F.col("labels")))).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except(F.col("labels"), allow))).alias("unexpected"),
    )
    return out.where(F.size("missing") > 0)


# --- NL completed-request tables ---------------------------------------------------

_MARK = re.compile(r"\[(\d+)\]")


def _footnoted(page_id: int, url: str, root: Element) -> list[tuple]:
    notes: dict[str, str] = {}
    for p in root.find_all("p"):
        t = p.text()
        m = re.match(r"\[(\d+)\] ", t)
        if m and m.group(1) not in notes:
            notes[m.group(1)] = t[m.end() :].strip()
    out = []
    body = root.find("tbody")
    if body is None:
        return out
    for pos, tr in enumerate(body.child_elements("tr"), start=1):
        tds = tr.child_elements("td")
        if not tds:
            continue
        link = tds[0].find("a")
        href = link.get("href") if link is not None else None
        holder = link if link is not None else tds[0]
        marks = [m.group(1) for s in holder.find_all("sup") for m in _MARK.finditer(s.text())]
        ident = holder.text(skip=lambda e: e.tag == "sup")
        comments = [notes[n] for n in marks if n in notes]
        cells = [td.text() for td in tds[1:4]] + [None] * (3 - len(tds[1:4]))
        out.append((pos, href, ident, comments, cells[0], cells[1], cells[2]))
    return out


def extract_footnoted_rows(pages: DataFrame) -> DataFrame:
    """NL completed-request rows, with superscript footnote marks turned into comments."""
    raw = extract(
        pages.where(F.col("url").contains("/atipp/completed")),
        _footnoted,
        "position int, download_url string, identifier string, comments array<string>, abstract string, date string, organization string",
        text_filter=lambda h: (h or "").replace("\x00", ""),
    )
    return raw.select(
        "page_id",
        "position",
        F.nullif(F.regexp_extract(F.col("download_url"), r"(\d+)", 1), F.lit("")).alias("id"),
        squish("identifier").alias("identifier"),
        "comments",
        squish("abstract").alias("abstract"),
        squish("date").alias("date"),
        squish("organization").alias("organization"),
        "download_url",
    )


# --- directory pages ---------------------------------------------------------------


def _mailto_links(page_id: int, url: str, root: Element) -> list[tuple]:
    out = []
    pos = 0
    for a in root.elements():
        href = a.get("href") if a.tag == "a" else None
        if href is not None and href.startswith("mailto:"):
            pos += 1
            holder = a.parent
            name = "".join(s.text() for s in holder.child_elements("strong")) if holder is not None else ""
            out.append((pos, name, href))
    return out


def extract_contacts(pages: DataFrame, url: str) -> DataFrame:
    """Coordinator names and normalized emails from the mailto links of the latest fetch of a directory page."""
    raw = extract(latest_fetch(pages, url), _mailto_links, "position int, name string, href string")
    return raw.select("position", squish("name").alias("name"), F.lower(F.regexp_replace(F.col("href"), r"\Amailto:", "")).alias("email"))


def _title_rows(page_id: int, url: str, root: Element) -> list[tuple]:
    out = []
    for pos, tr in enumerate(root.find_all("tr"), start=1):
        tds = tr.child_elements("td")
        if len(tds) >= 4:
            out.append((pos, tds[1].text(), tds[3].text()))
    return out


def extract_title_aliases(pages: DataFrame, url: str) -> DataFrame:
    """Legal title to applied title, empty applied titles skipped, the earliest row winning."""
    raw = extract(latest_fetch(pages, url), _title_rows, "row int, legal_title string, applied_title string")
    rows = raw.select("row", squish("legal_title").alias("legal_title"), squish("applied_title").alias("applied_title"))
    rows = rows.where(F.col("applied_title") != "")
    return rows.groupBy("legal_title").agg(F.min_by("applied_title", "row").alias("applied_title"))


# --- listing joined to detail ------------------------------------------------------------


def merge_list_detail(listing_rows: DataFrame, detail: DataFrame) -> DataFrame:
    """Listing rows joined to detail pages on URL; detail values win, disagreements are flagged."""
    d = detail.select(
        F.col("page_id").alias("detail_page_id"),
        F.col("url").alias("_durl"),
        F.col("organization").alias("_d_org"),
        F.col("publication_date").alias("_d_date"),
        F.col("abstract").alias("_d_abs"),
        "letters",
        "notes",
        "files",
    )
    j = listing_rows.join(d, listing_rows["url"] == d["_durl"], "inner")

    def both_differ(a: Column, b: Column) -> Column:
        return a.isNotNull() & b.isNotNull() & (a != b)

    def empty(c: str) -> Column:
        return F.coalesce(F.size(F.col(c)) == 0, F.lit(True))

    return j.select(
        F.col("page_id").alias("listing_page_id"),
        "detail_page_id",
        "url",
        "id",
        "identifier",
        F.coalesce(F.col("_d_org"), F.col("organization")).alias("organization"),
        F.coalesce(F.col("_d_date"), F.col("date")).alias("date"),
        F.coalesce(F.col("_d_abs"), F.col("abstract")).alias("abstract"),
        both_differ(F.col("_d_org"), F.col("organization")).alias("organization_differs"),
        both_differ(F.col("_d_date"), F.col("date")).alias("date_differs"),
        (F.col("abstract").isNotNull() & ~F.coalesce(F.col("_d_abs").contains(F.col("abstract")), F.lit(False))).alias("abstract_missing"),
        (empty("letters") & empty("notes") & empty("files")).alias("no_attachments"),
    )


# The disagreements of a merged listing and detail pair that are reported as issues.
LIST_DETAIL_CHECKS = ("organization_differs", "date_differs", "abstract_missing", "no_attachments")


def list_detail_issues(merged: DataFrame, listing_rows: DataFrame, detail: DataFrame) -> DataFrame:
    """One issue row per disagreement of a merged listing and detail pair.

    ``merged`` is the output of ``merge_list_detail``; the listing and detail
    values are joined back by page ids so each issue shows what the listing
    said (``observed``) and what the detail page says (``expected``). The
    record key is the record id and both page ids.
    """
    sides = merged.join(
        listing_rows.select(
            F.col("page_id").alias("listing_page_id"), "url", F.col("organization").alias("_l_org"),
            F.col("date").alias("_l_date"), F.col("abstract").alias("_l_abs"),
        ),
        ["listing_page_id", "url"],
    ).join(
        detail.select(
            F.col("page_id").alias("detail_page_id"), F.col("organization").alias("_d_org"),
            F.col("publication_date").alias("_d_date"), F.col("abstract").alias("_d_abs"),
        ),
        "detail_page_id",
    )
    observed = {"organization_differs": "_l_org", "date_differs": "_l_date", "abstract_missing": "_l_abs"}
    expected = {"organization_differs": "_d_org", "date_differs": "_d_date", "abstract_missing": "_d_abs"}
    field = {"organization_differs": "organization", "date_differs": "date", "abstract_missing": "abstract", "no_attachments": "documents"}
    found = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in LIST_DETAIL_CHECKS]))
    rows = sides.withColumn("_rule", F.explode(found))

    def pick(mapping: dict[str, str]) -> Column:
        out = F.lit(None).cast("string")
        for rule, col in mapping.items():
            out = F.when(F.col("_rule") == rule, F.col(col)).otherwise(out)
        return out

    rule_field = F.element_at(F.create_map(*[x for k, v in field.items() for x in (F.lit(k), F.lit(v))]), F.col("_rule"))
    return rows.select(
        F.lit("bc").alias("source"),
        F.concat_ws(":", F.col("id"), F.col("listing_page_id").cast("string"), F.col("detail_page_id").cast("string")).alias("record_key"),
        F.col("_rule").alias("rule"),
        rule_field.alias("field"),
        pick(observed).alias("observed"),
        pick(expected).alias("expected"),
    )


# --- municipal activity reports ----------------------------------------------------------


def _record_tables(page_id: int, url: str, root: Element) -> list[tuple]:
    out = []
    for pos, table in enumerate((t for t in root.find_all("table") if t.get("width") == "611"), start=1):
        rows = [tr for tr in table.elements() if tr.tag == "tr"]
        if len(rows) < 3:
            continue
        tds = rows[1].child_elements("td")
        cells = [td.text() for td in tds[:5]] + [None] * (5 - len(tds[:5]))
        out.append((pos, cells[0], cells[1], cells[2], cells[3], cells[4], rows[2].text()))
    return out


def extract_record_tables(pages: DataFrame) -> DataFrame:
    """Halifax requests laid out as one table per record: identifier, year, month, pages, decision, summary.

    Pages is null when its cell mentions an Excel file; text that is neither
    gives a null count and is kept as ``pages_text`` for reporting.
    """
    raw = extract(
        pages,
        _record_tables,
        "position int, identifier string, year string, month string, pages string, decision string, summary string",
        marker="611",
    )
    ident = squish("identifier")
    pages_text = squish("pages")
    return raw.select(
        "page_id",
        "position",
        ident.alias("identifier"),
        F.regexp_extract(ident, r"\AAR-\d{2}-0*(\d+)\z", 1).try_cast("long").alias("position_in_year"),
        F.date_format(F.try_to_date(F.concat_ws(" ", squish("year"), squish("month")), "yyyy MMMM"), "yyyy-MM").alias("date"),
        F.when(pages_text.contains("Excel file"), F.lit(None).cast("long")).otherwise(pages_text.try_cast("long")).alias("number_of_pages"),
        pages_text.alias("pages_text"),
        F.lower(squish("decision")).alias("decision"),
        squish(F.regexp_replace(F.col("summary"), "Request Summary:", "")).alias("abstract"),
    )


def _period_tables(page_id: int, url: str, root: Element) -> list[tuple]:
    out = []
    for table in root.find_all("table"):
        caption = table.find("caption")
        rows = [tr for tr in table.elements() if tr.tag == "tr"]
        if caption is not None:
            # caption style: the caption states the period, the first row is the header
            period_text, data_rows, style = caption.text(), rows[1:], "caption"
        elif table.get("cellpadding") == "5" and table.get("summary") is None and rows:
            # first-row style: the first row states the period, two rows are skipped
            period_text, data_rows, style = rows[0].text(), rows[2:], "first_row"
        else:
            continue
        for pos, tr in enumerate(data_rows, start=1):
            tds = tr.child_elements("td")
            if len(tds) < 2:
                continue
            docs = []
            for tag, kind in (("p", "order"), ("ul", "disclosure")):
                for holder in tds[1].child_elements(tag):
                    for a in holder.find_all("a"):
                        docs.append((kind, a.text(), a.get("href")))
            out.append((style, period_text, pos, tds[0].text(), tds[1].text(), docs))
    return out


def extract_period_tables(pages: DataFrame) -> DataFrame:
    """Activity-report tables whose caption or first row states the reporting period.

    A caption holds two day-first dates; a first row reads "Activity Report for
    the period <Month> – <Month> <year>". Either becomes ``start/end``. Links
    in paragraphs are order documents, links in lists disclosure documents.
    """
    raw = extract(
        pages,
        _period_tables,
        "style string, period_text string, position int, identifier string, abstract_text string, "
        "documents array<struct<type:string,title:string,download_url:string>>",
        marker=r"(?i)<caption|cellpadding",
    )
    caption_dates = F.transform(
        F.regexp_extract_all(F.col("period_text"), F.lit(r"(\d{2}-\d{2}-\d{4})"), 1),
        lambda d: F.date_format(F.try_to_date(d, "dd-MM-yyyy"), "yyyy-MM-dd"),
    )
    m = r"Activity Report for the period (\S+) – (\S+) (\d+)"
    text = squish("period_text")
    year = F.regexp_extract(text, m, 3)

    def month_start(group: int) -> Column:
        return F.date_format(F.try_to_date(F.concat(year, F.lit("-"), F.regexp_extract(text, m, group), F.lit("-01")), "yyyy-MMMM-dd"), "yyyy-MM-dd")

    period = F.when(F.col("style") == "caption", F.array_join(caption_dates, "/")).otherwise(F.concat_ws("/", month_start(1), month_start(2)))
    ident = F.regexp_replace(F.col("identifier"), r"(?U)\s", "")
    return raw.select(
        "page_id",
        "position",
        ident.alias("identifier"),
        F.coalesce(
            F.regexp_extract(ident, r"\A[A-Z]-\d{4}-0*(\d+)\z", 1).try_cast("long"),
            F.regexp_extract(ident, r"\A\d{2}-0*(\d+)\z", 1).try_cast("long"),
        ).alias("position_in_period"),
        F.nullif(period, F.lit("")).alias("date"),
        squish("abstract_text").alias("abstract"),
        "documents",
    )


# --- federal search pages --------------------------------------------------------------

CONTACT_LINK_TITLE = "Contact this organization about this ATI Request."


def _facets(page_id: int, url: str, root: Element) -> list[tuple]:
    out = []
    for ul in root.find_all("ul"):
        if "facet" in (ul.get("id") or "") and "organization" in (ul.get("id") or ""):
            for a in ul.find_all("a"):
                name = "".join(c for c in a.children if isinstance(c, str)).strip()
                out.append(("facet", name, a.get("href")))
    for a in root.find_all("a"):
        if a.get("title") == CONTACT_LINK_TITLE:
            out.append(("contact", None, a.get("href")))
            break
    for li in root.find_all("li", "next"):
        link = li.find("a")
        if link is not None:
            out.append(("next", None, link.get("href")))
            break
    return out


def extract_facet_emails(pages: DataFrame) -> DataFrame:
    """Per organization facet: the email of the first contact link on its page, else on its next page.

    Facet, contact and next links are extracted from every page; facet pages
    and next pages are found by URL with equi-joins (link path against the
    page URL's path). Of a page fetched several times the newest fetch counts.
    Every organization appears once, with a null email when none is found.
    """
    newest = pages.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    pages = pages.join(newest.select("page_id"), "page_id", "left_semi")
    raw = extract(pages, _facets, "kind string, name string, href string")
    urls = pages.select("page_id", F.parse_url(F.col("url"), F.lit("PATH")).alias("_path"), F.parse_url(F.col("url"), F.lit("QUERY")).alias("_query"))
    raw = raw.join(urls, "page_id")
    facets = raw.where(F.col("kind") == "facet").select("name", F.col("href").alias("facet_href"))
    first_contact = raw.where(F.col("kind") == "contact").groupBy("page_id").agg(F.min("href").alias("contact"))
    nexts = raw.where(F.col("kind") == "next").groupBy("page_id").agg(F.min("href").alias("next_href"))
    page_key = F.concat_ws("?", F.col("_path"), F.col("_query"))
    keyed = urls.select("page_id", page_key.alias("_key")).join(first_contact, "page_id", "left").join(nexts, "page_id", "left")
    facet_page = keyed.select(F.col("_key").alias("facet_href"), "contact", "next_href")
    next_page = keyed.select(F.col("_key").alias("next_href"), F.col("contact").alias("next_contact"))
    j = facets.join(facet_page, "facet_href", "left").join(next_page, "next_href", "left")
    href = F.coalesce(F.col("contact"), F.col("next_contact"))
    email = F.lower(F.replace(F.nullif(F.regexp_extract(href, r"email=([^&]+)", 1), F.lit("")), F.lit("mailto:"), F.lit("")))
    return j.groupBy("name").agg(F.min(email).alias("email"))


def _first_href(e: Element) -> str | None:
    for d in e.elements():
        if d.get("href") is not None:
            return d.get("href")
    return None


def _result_panels(page_id: int, url: str, root: Element) -> list[tuple]:
    out = []
    panels = [d for d in root.find_all("div") if d.get("class") == "panel panel-default"]
    for pos, div in enumerate(panels, start=1):
        heading = next((c for c in div.child_elements("div") if c.get("class") == "panel-heading"), None)
        body = next((c for c in div.child_elements("div") if c.get("class") == "panel-body"), None)
        if heading is None:
            continue
        number = heading.find("span")
        org = body.find("span") if body is not None else None
        out.append((pos, heading.text(), org.text() if org is not None else None, number.text() if number is not None else None, _first_href(div)))
    return out


def extract_result_panels(pages: DataFrame) -> DataFrame:
    """Each result panel of the federal search pages: organization, request number and its form link.

    Panels whose heading reads ``N/A`` are skipped; the text after ``email=``
    in the link is lower-cased, as the form links are compared without case
    in the address.
    """
    raw = extract(pages, _result_panels, "position int, heading string, organization string, number string, href string", marker="panel-heading")
    href = F.col("href")
    at = F.instr(href, "email=")
    link = F.when(at > 0, F.concat(F.substring(href, 1, at + 5), F.lower(F.expr("substring(href, instr(href, 'email=') + 6)")))).otherwise(href)
    return raw.where(F.col("heading") != "N/A").select("page_id", "position", "organization", "number", link.alias("url"))


def check_form_urls(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Issues for observed form links whose (organization, number) is unknown or whose URL differs.

    ``observed`` has ``page_id, organization, number, url``; ``expected`` has
    ``organization, identifier, url`` (line breaks in identifiers count as
    ``\\n``). One left equi-join on the key.
    """
    exp = expected.select(
        F.col("organization").alias("_org"),
        F.regexp_replace(F.col("identifier"), r"\r\n?", "\n").alias("_num"),
        F.col("url").alias("_expected"),
    )
    j = observed.join(exp, (F.col("organization") == F.col("_org")) & (F.col("number") == F.col("_num")), "left")
    key = F.concat_ws("-", F.col("organization"), F.col("number"))
    unknown = issues(j.where(F.col("_org").isNull()), "federal_search", key, "unknown_form_key", "url", F.col("url"), None)
    differs = issues(
        j.where(F.col("_org").isNotNull() & ~F.col("url").eqNullSafe(F.col("_expected"))),
        "federal_search", key, "form_url_differs", "url", F.col("url"), F.col("_expected"),
    )
    return unknown.unionByName(differs)


# --- file links ------------------------------------------------------------------------

# Extensions whose links keep their own file name when stored; other links are stored as input.csv.
NAMED_EXTENSIONS = ("csv", "xls", "xlsx", "doc")


def _anchors(page_id: int, url: str, root: Element) -> list[tuple]:
    return [(pos, a.get("href")) for pos, a in enumerate((a for a in root.find_all("a") if a.get("href") is not None), start=1)]


def extract_links(pages: DataFrame, href_pattern: str, keep_query: bool = False) -> DataFrame:
    """Links whose href matches ``href_pattern``, made absolute on the page's scheme and host.

    Spaces in the link are escaped as ``%20``. File links (``keep_query``
    false) keep only their path; month, report and next-page links keep their
    query too. ``local_name`` is the link's base name for csv, xls, xlsx and
    doc files, else ``input.csv``.
    """
    raw = extract(pages, _anchors, "position int, href string").where(F.col("href").rlike(href_pattern))
    base = pages.select("page_id", F.concat(F.parse_url("url", F.lit("PROTOCOL")), F.lit("://"), F.parse_url("url", F.lit("HOST"))).alias("_origin"))
    href = F.replace(F.col("href"), F.lit(" "), F.lit("%20"))
    absolute = F.when(href.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), href).otherwise(
        F.concat(F.col("_origin"), F.when(href.startswith("/"), F.lit("")).otherwise(F.lit("/")), href)
    )
    path_only = F.regexp_replace(absolute, r"[?#].*\z", "")
    link = absolute if keep_query else path_only
    name = F.substring_index(F.regexp_replace(absolute, r"[?#].*\z", ""), "/", -1)
    ext = F.lower(F.substring_index(name, ".", -1))
    local = F.when(F.instr(name, ".") > 0, F.when(ext.isin(*NAMED_EXTENSIONS), name)).otherwise(F.lit(None))
    return raw.join(base, "page_id").select("page_id", "position", link.alias("link"), F.coalesce(local, F.lit("input.csv")).alias("local_name"))


# --- HTML fragments ----------------------------------------------------------------------

# Tags kept by the fragment sanitizer; every other tag is dropped (its text kept,
# except inside script and style), and only href attributes survive.
SAFE_TAGS = [
    "a", "abbr", "acronym", "address", "b", "big", "blockquote", "br", "cite", "code", "dd", "del", "dfn", "div", "dl",
    "dt", "em", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "i", "img", "ins", "kbd", "li", "ol", "p", "pre", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "tt", "ul", "var",
]


def sanitize_fragment(html: str | None) -> str | None:
    """Keep safe tags with only their href; drop white space after each tag."""
    if html is None:
        return None
    from html import escape

    from foilake.functions.html import VOID

    safe = set(SAFE_TAGS)
    out: list[str] = []

    def walk(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str):
                out.append(escape(child, quote=False))
            elif child.tag in ("script", "style"):
                continue
            elif child.tag in safe:
                href = child.get("href")
                out.append(f"<{child.tag}" + (f' href="{escape(href)}"' if href is not None else "") + ">")
                walk(child)
                if child.tag not in VOID:
                    out.append(f"</{child.tag}>")
            else:
                walk(child)

    walk(parse(html))
    return re.sub(r">\s+", ">", "".join(out)).strip()


def sanitize_html(df: DataFrame, col: str, key: str) -> DataFrame:
    """``key, <col>`` sanitized, in Arrow batches; rows without markup pass through unparsed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf[col] = [sanitize_fragment(v) if isinstance(v, str) and "<" in v else v for v in pdf[col]]
            yield pdf[[key, col]]

    schema = df.select(key, col).schema
    return df.select(key, col).mapInPandas(run, schema)
