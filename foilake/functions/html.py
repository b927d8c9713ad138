"""A small element tree over Python's ``html.parser`` for extracting fields from fetched pages.

Spark's XPath functions need well-formed XML, which fetched pages are not
(unclosed ``<br>``, truncated bodies), so page extraction runs this parser in
Arrow-batched Python tasks. It builds a plain tree of ``Element`` nodes:
void tags never take children, an end tag closes the nearest matching open
element, and unmatched end tags are ignored. Character references are decoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def text(self, skip: Callable[[Element], bool] | None = None) -> str:
        """All descendant text in document order; elements for which ``skip`` is true are left out."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node is self or skip is None or not skip(node):
                stack.extend(reversed(node.children))
        return "".join(out)

    def elements(self) -> Iterator[Element]:
        """Descendant elements in document order."""
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find_all(self, tag: str, cls: str | None = None) -> list[Element]:
        return [e for e in self.elements() if e.tag == tag and (cls is None or e.has_class(cls))]

    def find(self, tag: str, cls: str | None = None) -> Element | None:
        for e in self.elements():
            if e.tag == tag and (cls is None or e.has_class(cls)):
                return e
        return None

    def child_elements(self, tag: str | None = None) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element) and (tag is None or c.tag == tag)]

    def has_class(self, cls: str) -> bool:
        return cls in (self.attrs.get("class") or "").split()

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        el = Element(tag, dict(attrs), self.current)
        self.current.children.append(el)
        if tag not in VOID:
            self.current = el

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Element:
    """Parse a page into an element tree rooted at a ``#root`` element."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
