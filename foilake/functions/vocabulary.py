"""Fixed vocabularies of the canonical request record.

These values define what the harmonized data means, so they are stated here
plainly and in one place. Patterns are Java regular expressions, as used by
Spark's ``rlike`` and ``regexp_replace``.
"""

from __future__ import annotations

COUNTRY_DIVISION = "ocd-division/country:ca"

# Division identifiers of each source, keyed by our feed or source code.
DIVISION_IDS = {
    "federal": "ocd-division/country:ca",
    "calgary": "ocd-division/country:ca/csd:4806016",
    "edmonton": "ocd-division/country:ca/csd:4811061",
    "bc": "ocd-division/country:ca/province:bc",
    "nl": "ocd-division/country:ca/province:nl",
    "halifax": "ocd-division/country:ca/csd:1209034",
    "burlington": "ocd-division/country:ca/csd:3524002",
    "sudbury": "ocd-division/country:ca/csd:3553005",
    "markham": "ocd-division/country:ca/csd:3519036",
    "ottawa": "ocd-division/country:ca/csd:3506008",
    "toronto": "ocd-division/country:ca/csd:3520005",
    "waterloo": "ocd-division/country:ca/cd:3530",
}

BC_DIVISION_SUFFIX = "/province:bc"
NL_DIVISION_SUFFIX = "/province:nl"

# Outcome cleaning: a one-character parenthetical (a citation such as "(a)"),
# then any other parenthetical, closed or not.
PARENTHETICAL_CITATION = r"(?s)\(.\)"
PARENTHETICAL = r"\([^)]+\)?"
# Unicode punctuation and the object replacement character become spaces.
PUNCTUATION = "[\\p{P}\\x{FFFC}]"

# A cleaned outcome that is junk: empty, a cell reference, a number, a date
# fragment, ten digits or spaces, or one of these fixed phrases.
INVALID_OUTCOME_PHRASES = [
    "closed",
    "disposition",
    "electronic package sent sept28 15",
    "other",
    "request is disregarded",
    "request number",
    "statement of disagreement filed",
    "test disposition",
]
INVALID_OUTCOME = (
    r"\A(?:|=(?:f\d+)?|\d+|[a-z]{3} \d{1,2}|[\d ]{10}|"
    + "|".join(INVALID_OUTCOME_PHRASES)
    + r")\z"
)

# Decision labels and the words that announce them, in the order they are
# tried; the first label with a cue in the cleaned text wins. "*" stands for the
# rest of a word. "after all": somewhere after the word "all" or "al".
DECISION_CUES = {
    "correction": {"anywhere": ["correction"]},
    "discontinued": {"anywhere": ["abandon*", "consult other institution", "forwarded out", "transferred", "withdrawn"]},
    "in progress": {"anywhere": ["in progress", "in treatment"]},
    "treated informally": {"anywhere": ["informal*"]},
    "disclosed in part": {"anywhere": ["disclosed existing records except", "part*"]},
    "nothing disclosed": {
        "whole text": ["disregarded", "dublicate request", "nhq release refused"],
        "at the start": ["exc*", "exe*"],
        "after all": ["exc*", "exe*", "withheld"],
        "anywhere": [
            "aucun*",
            "available",
            "den*",
            "inexistant",
            "n existent pas",
            "no",
            "non existent",
            "none",
            "not*",
            "public*",
            "unable to process",
        ],
    },
    "all disclosed": {
        "whole text": ["disclosed", "disclosed all", "disclosed completely", "divulgation complète"],
        "anywhere": ["all d*", "all information", "enti*", "full*", "total*"],
    },
}

DECISIONS = list(DECISION_CUES)

# Decisions under which no pages are expected to be released.
NO_PAGE_DECISIONS = [
    "discontinued",
    "in progress",
    "nothing disclosed",
    "transferred",
    "treated informally",
]

# Known federal disposition phrases, as cleaned text.
KNOWN_DISPOSITIONS = [
    "abandoned",
    "abandoned after fee estimate",
    "abandoned by applicant",
    "all disclosed",
    "all disclosed communication totale",
    "all disclosed divulgation en totalité",
    "all disclosed f16",
    "all disclosedcommunication totale",
    "all disclosure",
    "all dosclosed",
    "all excluded",
    "all exempted",
    "all material excluded",
    "all material exempt",
    "aucun document existant",
    "aucune communication",
    "communication partielle",
    "communication totale",
    "consult other institution",
    "disclosed all",
    "disclosed in full",
    "disclosed in part",
    "disclosed in part divulgation en partie",
    "disclosed in part divulgation partielle",
    "divulgation complète",
    "divulgation partielle",
    "does not exist",
    "dublicate request",
    "exempt",
    "exempt entirely",
    "full disclosure",
    "full release",
    "fully disclosed",
    "in part",
    "in progress",
    "information entièrement divulguée",
    "n existent pas",
    "neither confirm nor deny",
    "neither confirmed nor denied",
    "nhq release refused",
    "no information",
    "no record exist",
    "no record exists",
    "no record located",
    "no records exist",
    "no records exist aucun document existant",
    "no records exist aucun dossier",
    "no records existaucun document n existe",
    "not disclosed",
    "nothing disclosed",
    "nothing to disclose",
    "partial",
    "partial commuinication",
    "partial communication",
    "test disposition",
    "transferred",
    "unable to process",
]

# Applicant free text (lower-cased, trimmed) to the canonical applicant type.
# A key mapped to None is dropped on purpose; unknown text passes through.
APPLICANT_TYPES = {
    "academic/researcher": "academia",
    "researcher": "academia",
    "business by agent": "business",
    "business": "business",
    "business/commercial": "business",
    "law firm": "business",
    "other governments": "government",
    "other public body": "government",
    "media": "media",
    "association": "organization",
    "association/group": "organization",
    "association/ group": "organization",
    "interest group": "organization",
    "organization/interest group": "organization",
    "political party": "organization",
    "general public": "public",
    "individual by agent": "public",
    "individual": "public",
    "individual/public": "public",
    '"': None,
    "agent": None,
    "fire reports": None,
    "formal": None,
    "other": None,
    "sensitive": None,
}

# Request class free text (lower-cased, trimmed) to the canonical classification.
CLASSIFICATIONS = {
    "consult": "consult",
    "general (continuing)": "general",
    "general information": "general",
    "general records": "general",
    "correction of personal information": "personal",
    "correction": "personal",
    "personal health information": "personal",
    "personal information": "personal",
    "personal health information/general informaiton": "mixed",
    "personal health information/general information": "mixed",
    "personal information/general information": "mixed",
    "investigation": None,
}

CLASSIFICATION_VALUES = ["consult", "general", "mixed", "personal"]
APPLICANT_TYPE_VALUES = ["academia", "business", "government", "media", "organization", "public"]
DECISION_VALUES = [
    "all disclosed",
    "correction",
    "disclosed in part",
    "discontinued",
    "in progress",
    "nothing disclosed",
    "treated informally",
]
DOCUMENT_TYPES = ["disclosure", "letter", "order", "note"]

# File extensions and their media types.
MEDIA_TYPES = {
    "pdf": "application/pdf",
    "xls": "application/vnd.ms-excel",
    "xlsm": "application/vnd.ms-excel.sheet.macroEnabled.12",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "mp3": "audio/mpeg",
    "wav": "audio/wav",
    "tif": "image/tiff",
    "csv": "text/csv",
    "mp4": "video/mp4",
}

# Greater Sudbury's five outcome indicator columns, in order, and the decision
# each one stands for.
SUDBURY_FLAGS = [
    "1_ALL_INFORMATION_DISCLOSED",
    "2_INFORMATION_DISCLOSED_IN_PART",
    "3_NO_INFORMATION_DISCLOSED",
    "4_NO_RESPONSIVE_RECORD_EXIST",
    "5_REQUEST_WITHDRAWN,_ABANDONED_OR_NON-JURISDICTIONAL",
]
SUDBURY_FLAG_DECISIONS = [
    "all disclosed",
    "disclosed in part",
    "nothing disclosed",
    "nothing disclosed",
    "discontinued",
]

# Bold labels of a BC detail page: all are required and no others are allowed.
BC_DETAIL_LABELS = ["Applicant Type", "Ministry", "Fees paid by applicant", "Publication Date"]

# Serial dates in spreadsheets count days from this date.
SERIAL_EPOCH = "1900-01-01"

# Threshold of the large-file share, in bytes (25 MiB).
LARGE_FILE_BYTES = 26214400

# A PDF whose cleaned text is at most this long needs text recognition.
SCAN_TEXT_LIMIT = 1000

# Upper edges of the organization size buckets.
BUCKET_EDGES = [10, 25, 50, 100, 250, 500, 1000, 1000000]

# Identifier shapes audited on published records, per source: (field, pattern).
# NL identifiers must also start with a code from the NL code table.
PUBLISHED_IDENTIFIER_RULES = {
    "calgary": ("identifier", r"\d{4}-[BCFGP]-\d{4}(?:-\d{3})?"),
    "edmonton": ("identifier", r"\d{4}-\d{4}(?:-\d{3})?"),
    "bc": ("identifier", r"[A-Z]{3}-\d{4}-\d{5}"),
    "nl": ("identifier", r"(.+)/\d{1,3}/\d{4}"),
    "halifax": ("identifier", r"AR-\d{2}-\d{3}"),
    "burlington": ("position", r"\d{1,2}"),
    "sudbury": ("identifier", r"FOI\d{4}-\d{1,3}"),
    "markham": ("identifier", r"\d{2}-\d{2}"),
    "ottawa": ("identifier", r"A-\d{4}-\d{5}"),
    "toronto": ("identifier", r"(?:AG|AP|COR|PHI)-\d{4}-\d{5}"),
    "waterloo": ("identifier", r"\d{8}|\d{7}|\d{5}"),
}
