"""Organization names, contacts and request-form links.

Contact names from a directory page are matched to the organization list by a
normalized name (after title aliases), else by the name of a parent
organization given in parentheses. Every step is a column expression or an
equi-join on the normalized key; the organization list is a small dimension
that adaptive execution broadcasts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilake.functions.text import literal_map, normalize_email
from foilake.functions.urls import encode_query
from foilake.operators.issues import issues

# Contact names whose contact point is not shared with any parent.
NO_PARENT_NAMES = ["Indian Residential Schools Resolution Canada"]
# Parents given by name where the parenthetical does not say it.
PARENT_OVERRIDES = {
    "Canada Employment Insurance Commission": "Employment and Social Development Canada",
    "Canadian International Development Agency (see Global Affairs Canada )": "Foreign Affairs, Trade and Development Canada",
    "National Round Table on the Environment and the Economy (see Environment and Climate Change Canada)": "Environment Canada",
    "International Centre for Human Rights and Democratic Development (see Global Affairs Canada )": "Foreign Affairs, Trade and Development Canada",
    "Passport Canada (see Immigration, Refugees and Citizenship Canada)": "Citizenship and Immigration Canada",
}


# Contact names that differ from the organization's by more than the match key evens out.
NAME_CORRECTIONS = {
    "Canada Science and Technology Museums Corporation": "Canada Science and Technology Museum",
    "Civilian Review and Complaints Commission for the Royal Canadian Mounted Police": "Civilian Review and Complaints Commission for the RCMP",
    "Federal Public Service Health Care Plan Administration Authority": "Public Service Health Care Plan",
    "Global Affairs Canada (formely Foreign Affairs, Trade and Development Canada)": "Foreign Affairs, Trade and Development Canada",
    "National Defence and the Canadian Armed Forces": "National Defence",
    "Office of the Administrator of the Ship-source Oil Pollution Fund": "Ship-source Oil Pollution Fund",
    "Office of the Ombudsman National Defence and Canadian Forces": "National Defence and Canadian Forces Ombudsman",
    "Port Metro Vancouver": "Vancouver Fraser Port Authority",
}
# Words of organization names that are misspelt in one of the lists.
NAME_TYPOS = {"commissionner": "commissioner", "transaction": "transactions"}
# What a name may begin or end with and still mean the same organization. One
# item of each list is dropped, the lists of endings one after the other.
NAME_OPENINGS = ["canadian ", "office of the ", "the "]
NAME_ENDINGS = [
    [", ltd."],
    [" agency", " company", " corporation", " inc.", ", the"],
    [" of canada", " canada"],
]


def _any_of(texts: Sequence[str]) -> str:
    return "(?:" + "|".join(re.escape(t) for t in texts) + ")"


def organization_match_key(c: Column) -> Column:
    """The part of an organization's name that tells it apart from others, in lower case.

    "Port of X" counts as "X port authority". Notes in parentheses, the word
    "and" (with an "employment" after it), and the usual openings and endings
    of names don't count. Null stays null.
    """
    name = F.translate(F.trim(F.lower(c)), "î", "i")
    port = F.when(name.startswith("port of "), F.concat(F.replace(name, F.lit("port of "), F.lit("")), F.lit(" port authority")))
    name = F.substring_index(F.coalesce(port, name), " (", 1)
    name = F.regexp_replace(name, "^" + _any_of(NAME_OPENINGS), "")

    def counts(word: Column, i: Column, words: Column) -> Column:
        joined = (word == "and") | ((word == "employment") & F.get(words, i - 1).eqNullSafe(F.lit("and")))
        return ~joined | (i == F.size(words) - 1)

    words = F.transform(F.split(name, " "), lambda w: F.coalesce(F.try_element_at(literal_map(NAME_TYPOS), w), w))
    name = F.array_join(F.filter(words, lambda w, i: counts(w, i, words)), " ")
    for endings in NAME_ENDINGS:
        name = F.regexp_replace(name, _any_of(endings) + "$", "")
    return name


def parent_name(c: Column, no_parent=NO_PARENT_NAMES, overrides: Mapping[str, str] = PARENT_OVERRIDES) -> Column:
    """The parent organization named in a contact name, or empty."""
    paren = F.regexp_extract(c, r"\((?:formerly|[Ss]ee)? *([^)]+)", 1)
    out = paren
    if overrides:
        m = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
        out = F.coalesce(F.try_element_at(m, c), paren)
    none = F.lit(False)
    for n in no_parent:
        none = none | c.contains(n)
    return F.when(none, F.lit("")).otherwise(out)


def aliased(c: Column, aliases: DataFrame | None, df: DataFrame, name_col: str) -> DataFrame:
    """Replace ``name_col`` through an alias table ``(legal_title, applied_title)`` with a left equi-join."""
    if aliases is None:
        return df.withColumn("_aliased", c)
    a = aliases.select(F.col("legal_title").alias("_from"), F.col("applied_title").alias("_to"))
    return df.join(a, df[name_col] == a["_from"], "left").withColumn("_aliased", F.coalesce(F.col("_to"), c)).drop("_from", "_to")


def resolve_organizations(contacts: DataFrame, orgs: DataFrame, aliases: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Match contacts ``(position, name, email)`` to organizations ``(org_id, code, name)``.

    Returns ``(resolved, unmatched)``. ``resolved`` has one row per organization
    (all of them) with the first matched contact's email and name and how it
    matched (``name``, ``parent`` or null); ``unmatched`` lists contacts that
    match no organization. When two organizations share a key the last (by code,
    then id) wins. Fixed corrections of contact names come before the aliases.
    """
    o = aliased(F.col("name"), aliases, orgs.select("org_id", "code", "name"), "name")
    keys = o.select("org_id", "code", organization_match_key(F.col("_aliased")).alias("_key"))
    keys = keys.groupBy("_key").agg(F.max(F.struct("code", "org_id")).getField("org_id").alias("org_id"))
    c = aliased(F.col("name"), aliases, contacts, "name")
    c = c.withColumns({"_k1": organization_match_key(F.coalesce(F.try_element_at(literal_map(NAME_CORRECTIONS), F.col("name")), F.col("_aliased"))), "_k2": organization_match_key(parent_name(F.col("name")))})
    by_name = keys.select(F.col("_key").alias("_k1"), F.col("org_id").alias("_o1"))
    by_parent = keys.select(F.col("_key").alias("_k2"), F.col("org_id").alias("_o2"))
    matched = c.join(by_name, "_k1", "left").join(by_parent, "_k2", "left")
    matched = matched.withColumns(
        {
            "org_id": F.coalesce(F.col("_o1"), F.col("_o2")),
            "matched_by": F.when(F.col("_o1").isNotNull(), F.lit("name")).when(F.col("_o2").isNotNull(), F.lit("parent")),
        }
    )
    firsts = matched.where(F.col("org_id").isNotNull()).groupBy("org_id").agg(
        F.min_by(F.struct("email", F.col("name").alias("contact_name"), "matched_by", "position"), "position").alias("_f")
    )
    resolved = orgs.select("org_id", "name").join(firsts, "org_id", "left").select(
        "org_id", "name", F.col("_f.email").alias("email"), F.col("_f.contact_name").alias("contact_name"), F.col("_f.matched_by").alias("matched_by"), F.col("_f.position").alias("position")
    )
    unmatched = matched.where(F.col("org_id").isNull()).select("position", "name", "email")
    return resolved, unmatched


def inexact_matches(resolved: DataFrame) -> DataFrame:
    """Organizations whose contact goes by another name, for a person to review."""
    return resolved.where(F.col("contact_name") != F.col("name")).select("position", F.col("contact_name").alias("contact"), "org_id", "name")


def audit_unmatched(unmatched: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare unmatched contacts, grouped by email, with a known-missing list ``(name, email)``.

    Reports ``new`` (an email not on the list), ``stale`` (a listed email no
    longer unmatched) and ``name_absent`` (a listed name, parenthetical removed,
    not among that email's unmatched names). Names per email are few: the
    grouping is by contact email.
    """
    grouped = unmatched.groupBy("email").agg(F.sort_array(F.collect_set(F.regexp_replace("name", r" \(.+", ""))).alias("names"))
    exp = expected.select(F.col("email").alias("_email"), F.col("name").alias("_name"))
    new = grouped.join(exp, grouped["email"] == exp["_email"], "left_anti")
    stale = exp.join(grouped, exp["_email"] == grouped["email"], "left_anti")
    listed = grouped.join(exp, grouped["email"] == exp["_email"]).where(~F.array_contains(F.col("names"), F.col("_name")))
    return (
        issues(new, "contacts", F.col("email"), "new_unmatched", "names", F.array_join("names", "; "), None)
        .unionByName(issues(stale, "contacts", F.col("_email"), "stale_missing_entry", "name", F.col("_name"), None))
        .unionByName(issues(listed, "contacts", F.col("email"), "name_absent", "names", F.array_join("names", "; "), F.col("_name")))
    )


# Form parameters passed through unescaped.
RAW_FORM_KEYS = ("disp", "email", "org", "req_num")


def form_url(params: Mapping[str, Column]) -> Column:
    return F.concat(F.lit("/forms/contact-ati-org?"), encode_query(params, RAW_FORM_KEYS))


def build_form_urls(requests: DataFrame, emails: DataFrame) -> DataFrame:
    """Form URL per (organization, request number); the last row (by row id) wins.

    ``requests`` are repaired federal rows with ``row_id, org_code,
    organization, identifier, decision_text, year, month, pages, summary``;
    ``emails`` maps ``code`` to ``email``.
    """
    e = emails.select(F.col("code").alias("_code"), normalize_email(F.col("email")).alias("email"))
    j = requests.join(e, requests["org_code"] == e["_code"], "left")
    month = F.date_format(F.try_to_date(F.concat(F.lit("2000-"), F.lpad(F.col("month").cast("string"), 2, "0"), F.lit("-01")), "yyyy-MM-dd"), "MMMM")
    url = form_url(
        {
            "org": F.col("organization"),
            "req_num": F.col("identifier"),
            "disp": F.col("decision_text"),
            "year": F.col("year"),
            "month": month,
            "pages": F.col("pages"),
            "req_sum": F.col("summary"),
            "req_pages": F.col("pages"),
            "email": F.col("email"),
        }
    )
    keyed = j.select("row_id", "organization", "identifier", url.alias("url"))
    return keyed.groupBy("organization", "identifier").agg(F.max_by("url", "row_id").alias("url"))
