"""Published request reports of cities: records for the staged table, and what changed between fetches of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.functions import vocabulary as V
from foilake.functions.html import Element
from foilake.operators import pages, records
from foilake.operators.files import media_type

CITIES = ("halifax", "markham", "ottawa")
DOCUMENT = "struct<type:string,title:string,download_url:string,media_type:string,byte_size:bigint,number_of_pages:bigint,number_of_rows:bigint,duration:double>"


def _division(url: str) -> Column:
    host = F.regexp_extract(url, r"//([a-z]+)\.", 1)
    return F.element_at(F.create_map(*[F.lit(x) for city in CITIES for x in (city, V.DIVISION_IDS[city])]), host)


def _documents() -> Column:
    """Linked documents with absolute addresses; their sizes are unknown until they are stored and measured."""
    site = F.regexp_extract("url", r"\A(\w+://[^/]*)", 1)
    nothing = F.lit(None)

    def document(d: Column) -> Column:
        link = d["download_url"]
        address = F.when(link.startswith("/"), F.concat(site, link)).otherwise(link)
        return F.struct(d["type"].alias("type"), d["title"].alias("title"), address.alias("download_url"), media_type(link).alias("media_type"), *[nothing.alias(c) for c in ("byte_size", "number_of_pages", "number_of_rows", "duration")])

    return F.transform("documents", document).cast(f"array<{DOCUMENT}>")


def city_versions(site_pages: DataFrame) -> DataFrame:
    """The newest version of every request in the reports of Halifax, Markham and Ottawa.

    ``identifier`` tells a city's requests apart. Of a number that stands twice on
    a page the first counts, and of several fetches the last that has it.
    """
    tables = pages.extract_record_tables(site_pages).withColumnRenamed("position_in_year", "number").drop("pages_text")
    reports = pages.extract_period_tables(site_pages).withColumnRenamed("position_in_period", "number")
    fetched = site_pages.select("page_id", "url", "fetched_at")
    found = tables.unionByName(reports, allowMissingColumns=True).join(fetched, "page_id")
    rows = found.select(
        _division("url").alias("division_id"),
        F.regexp_replace("identifier", r"(?U)\s", "").alias("identifier"),
        F.col("number").alias("position"), "abstract", "date", "decision", "number_of_pages", _documents().alias("documents"), "url",
        F.col("fetched_at").alias("scraped_at"), "page_id", (-F.col("position")).alias("_first"),
    ).where("division_id is not null and identifier <> ''")
    return records.latest_version(rows, ["division_id", "identifier"], ["scraped_at", "page_id", "_first"]).drop("_first")


#: What makes a new version of a request.
CONTENT = ("position", "abstract", "date", "decision", "number_of_pages")


def changed_versions(found: DataFrame, latest: DataFrame) -> DataFrame:
    """Staged versions for the ``found`` requests that are new or differ from the ``latest`` staged record.

    A request that is staged already keeps its record id; a new one takes its
    identifier. What is as staged, or older, gives no version, so a second run gives none.
    """
    links = lambda c: F.transform(F.coalesce(c, F.array().cast(f"array<{DOCUMENT}>")), lambda d: d["download_url"])
    known = latest.where(F.col("division_id").isin([V.DIVISION_IDS[c] for c in CITIES])).groupBy("division_id", "identifier").agg(
        F.max_by(F.struct("id", "scraped_at", *CONTENT, links(F.col("documents")).alias("links")), F.struct("scraped_at", "id")).alias("known")
    )
    joined = found.join(known, ["division_id", "identifier"], "left")
    same = links(F.col("documents")).eqNullSafe(F.col("known.links"))
    for column in CONTENT:
        same &= F.col(column).eqNullSafe(F.col(f"known.{column}"))
    news = joined.where(F.col("known").isNull() | (~same & (F.col("scraped_at") > F.col("known.scraped_at"))))
    return news.withColumn("id", F.coalesce("known.id", "identifier")).drop("known")


def _requests(page_id: int, url: str, root: Element) -> list[tuple]:
    """Number and details of each request on a report page, in page order, as text with single spaces."""
    out = []
    for table in root.find_all("table"):
        rows = [[cell.text().split() for cell in tr.child_elements() if cell.tag in ("td", "th")] for tr in table.elements() if tr.tag == "tr"]
        if table.get("width") == "611":
            out += [(rows[1][0], [*rows[1][1:], *(rows[2] if len(rows) > 2 else [])])] if len(rows) > 1 and rows[1] else []
        elif table.find("caption") is not None:
            out += [(r[0], r[1:2]) for r in rows[1:] if r]
        elif table.get("cellpadding") == "5":
            out += [(r[0], r[1:2]) for r in rows[2:] if r]
    return [(i, "".join(number), " ".join(" ".join(cell) for cell in details)) for i, (number, details) in enumerate(out)]


def report_changes(site_pages: DataFrame) -> DataFrame:
    """Requests that a later fetch of a report page added, removed or reworded.

    ``page_id, url, number, change, old_details, new_details``; each fetch is
    compared with the one before it of the same address.
    """
    city = site_pages.where(_division("url").isNotNull())
    fetches = records.with_previous(city.select("page_id", "url", "fetched_at"), "url", ["fetched_at", "page_id"], ["page_id"]).where("not is_first")
    requests = pages.extract(city, _requests, "position int, number string, details string", marker="(?i)<table")
    rows = requests.groupBy("page_id", "number").agg(F.min_by("details", "position").alias("details"))
    new = fetches.join(rows, "page_id").select("page_id", "url", "number", F.col("details").alias("new_details"), F.lit(True).alias("is_new"))
    old = fetches.join(rows.withColumnRenamed("page_id", "prev_page_id"), "prev_page_id").select("page_id", "url", "number", F.col("details").alias("old_details"), F.lit(True).alias("is_old"))
    both = new.join(old, ["page_id", "url", "number"], "full")
    change = F.when(F.col("is_old").isNull(), "added").when(F.col("is_new").isNull(), "removed").when(~F.col("old_details").eqNullSafe(F.col("new_details")), "changed")
    return both.select("page_id", "url", "number", change.alias("change"), "old_details", "new_details").where("change is not null")
