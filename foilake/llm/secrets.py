"""Find credentials in texts: all rules at once, in one pass over each text's bytes.

An automaton made of all rules finds where matches may start (see
``automaton``). At those few places the rule itself gives the match's end and
its secret part, which must be long enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.llm.automaton import StartFinder


@dataclass(frozen=True)
class Rule:
    """A byte pattern; of its matches, leftmost first and without overlaps, those count whose ``group`` has ``least`` bytes.

    ``start`` is what the automaton searches for, where it can be narrower than the pattern.
    """

    kind: str
    pattern: bytes
    least: int
    group: int = 0
    ignore_case: bool = False
    start: bytes | None = None


RULES = (
    Rule("assign", rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, group=2, ignore_case=True),
    Rule("access", rb"AKIA[A-Z0-9]+", 20, start=rb"AKIA[A-Z0-9]{16,}"),
    Rule("hex", rb"[0-9a-f]+", 24, start=rb"[0-9a-f]{24,}"),
)
#: Credentials with a format of their own.
FORMATS = (
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 40),
    Rule("code_host", rb"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat", rb"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("maps", rb"AIza[A-Za-z0-9_-]+", 39),
    Rule("payment", rb"[rs]k_live_[A-Za-z0-9]+", 24),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _characters(data: bytes, places: set[int]) -> dict[int, int]:
    """How many characters stand before each of some places in the bytes."""
    out, at, chars = {}, 0, 0
    for place in sorted(places):
        chars += len(data[at:place].decode("utf-8", "surrogatepass"))
        out[place], at = chars, place
    return out


def _scan(rules: Sequence[Rule], finder: StartFinder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = finder.rows()
        exact = [re.compile(r.pattern, re.IGNORECASE if r.ignore_case else 0) for r in rules]
        for batch in batches:
            found = []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                spans, free = [], [0] * len(rules)
                for at, patterns in reversed(finder.find(data, rows)):
                    for i, rule in enumerate(rules):
                        if patterns >> i & 1 and at >= free[i] and (match := exact[i].match(data, at)):
                            free[i] = match.end()
                            if len(match[rule.group]) >= rule.least:
                                spans.append((at, i, match.end()))
                if spans and len(data) != len(text.as_py()):
                    char = _characters(data, {p for a, _, b in spans for p in (a, b)})
                    spans = [(char[a], i, char[b]) for a, i, b in spans]
                found.append([{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    return run


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Spans are in code points, end exclusive, ordered by start and then as the
    rules are listed. A null text has none.
    """
    finder = StartFinder([(r.start or r.pattern, r.ignore_case) for r in rules])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan(rules, finder), f"doc_id long, spans {SPANS}")
