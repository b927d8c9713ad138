"""The main text of web pages, by a graphical model on the tree of a page's blocks.

Every block element is a node that is main text or not. What can be seen of it
(its tag, the words of its class and id, its amount of text and links) speaks
for one or the other, and parent and child tend to agree. Messages passed from
the leaves to the root and back combine all of this exactly, since the graph is
a tree: each block gets the probability that it is main text given the whole
page. The probabilities of both kinds are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from foilake.llm.labelled_pages import PAGES

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN = frozenset("button head iframe noscript object option script select style svg template textarea title".split())
#: What may stand in a head; any other opening tag, or text, ends one that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of these, up to the nearest of the enclosing ones.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    tag: str
    parent: int
    label: bool | None
    hints: frozenset[str]
    text: int = 0
    links: int = 0


@dataclass
class Page(HTMLParser):
    """The blocks of a page, parents before children, and its text pieces as ``(block, text)``; ``None`` ends a paragraph."""

    blocks: list[Block] = field(default_factory=lambda: [Block("html", 0, None, frozenset())])
    pieces: list[tuple[int, str | None]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden = self.linked = 0

    def _close(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.linked -= tag == "a"
        if any(tag in BLOCKS for tag, _ in self.open[depth:]):
            self.pieces.append((0, None))
        del self.open[depth:]

    def _close_within(self, tags: set[str], scope: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return self._close(depth)
            if self.open[depth][0] in scope:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._close_within({"head"}, {"body", "template"})
        elif self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag == "br":
            self.pieces.append((self.open[-1][1], " "))
        if tag in BLOCKS:
            self._close_within({"p"}, BLOCKS - {"p"})
            if tag in CLOSES:
                self._close_within(*CLOSES[tag])
            self.pieces.append((0, None))
        if tag in EMPTY or tag == "html":
            return
        block = self.open[-1][1]
        if tag in BLOCKS:
            known = dict(attrs)
            label = True if "data-main" in known else False if "data-other" in known else self.blocks[block].label
            hints = _WORD.findall(f"{known.get('class') or ''} {known.get('id') or ''} {known.get('role') or ''}".lower())
            self.blocks.append(Block(tag, block, label, frozenset(hints)))
            block = len(self.blocks) - 1
        self.open.append((tag, block))
        self.hidden += tag in HIDDEN
        self.linked += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self._close(depth)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip(" \t\n\f\r"):
            self._close(len(self.open) - 1)
        if not self.hidden:
            block = self.open[-1][1]
            self.pieces.append((block, data))
            size = len(data) - data.count(" ")
            self.blocks[block].text += size
            self.blocks[block].links += size * bool(self.linked)


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    return page


def _features(page: Page) -> list[list[str]]:
    """What is seen of each block: tag, hints, amount of own text, and share of links below it."""
    text, links = [b.text for b in page.blocks], [b.links for b in page.blocks]
    for i in range(len(page.blocks) - 1, 0, -1):
        text[page.blocks[i].parent] += text[i]
        links[page.blocks[i].parent] += links[i]
    return [
        [f"tag {b.tag}", f"text {min(3, len(str(b.text // 10))) if b.text else 0}", f"links {round(2 * links[i] / text[i]) if text[i] else '-'}", *(f"hint {h}" for h in b.hints)]
        for i, b in enumerate(page.blocks)
    ]


class PageModel:
    """Evidence for and against main text in log odds, and how parent and child go together."""

    def __init__(self, labelled: Sequence[str], smoothing: float = 0.1) -> None:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        sizes = [0, 0]
        pairs = [[1.0, 1.0], [1.0, 1.0]]
        for html in labelled:
            page = read_page(html)
            for block, features in zip(page.blocks, _features(page), strict=True):
                main = bool(block.label)
                seen[main].update(features)
                sizes[main] += 1
                pairs[bool(page.blocks[block.parent].label)][main] += 1
        self.evidence = {
            f: math.log((seen[1][f] + smoothing) / (sizes[1] + 2 * smoothing)) - math.log((seen[0][f] + smoothing) / (sizes[0] + 2 * smoothing))
            for f in seen[0] | seen[1]
        }
        self.pairs = [[n / sum(row) for n in row] for row in pairs]

    def main_probabilities(self, page: Page) -> list[float]:
        """For each block the probability that it is main text, given the whole page."""
        (other_other, other_main), (main_other, main_main) = self.pairs
        belief = [sum(self.evidence.get(f, 0.0) for f in features) for features in _features(page)]
        belief[0] = -20.0  # the page as a whole is not main text
        up = [0.0] * len(belief)
        for i in range(len(belief) - 1, 0, -1):
            odds = math.exp(max(-40.0, min(40.0, belief[i])))
            up[i] = math.log((main_main * odds + main_other) / (other_main * odds + other_other))
            belief[page.blocks[i].parent] += up[i]
        for i in range(1, len(belief)):
            odds = math.exp(max(-40.0, min(40.0, belief[page.blocks[i].parent] - up[i])))
            belief[i] += math.log((main_main * odds + other_main) / (main_other * odds + other_other))
        return [1 / (1 + math.exp(-max(-40.0, min(40.0, b)))) for b in belief]


def main_text(html: str, model: PageModel) -> str:
    """The page's main text: its paragraphs in page order, joined by an empty line, white space inside them as one space."""
    page = read_page(html)
    main = [p > 0.5 for p in model.main_probabilities(page)]
    paragraphs, now = [], []
    for block, piece in [*page.pieces, (0, None)]:
        if piece is not None:
            if main[block]:
                now.append(piece)
        elif now:
            paragraphs.append(" ".join("".join(now).split()))
            now = []
    return "\n\n".join(p for p in paragraphs if p)


def extract_main_text(html: Column, labelled: Sequence[str] = PAGES) -> Column:
    """The main text of each page; empty for null, for an empty page, and where no block is main text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PageModel(labelled)
        for pages in batches:
            yield pa.array([main_text(p.as_py() or "", model) for p in pages], pa.string())

    return F.arrow_udf(run, "string")(html)
