"""Parse HTML into an element tree with text ranges, tolerating malformed markup."""

import re
from collections import Counter
from html.parser import HTMLParser

# Tags grouped by HTML layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre address caption dt figcaption legend summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center dd details dialog div dl fieldset figure footer form header hgroup li main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Very long numeric character references can exceed Python's digit limit for integer parsing.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{1000,};?")


class Element:
    """An HTML element whose subtree spans the page's ``pieces[start:stop]`` and ``elements[number:end]``."""

    __slots__ = (
        "tag",
        "attributes",
        "parent",
        "number",
        "end",
        "start",
        "stop",
        "own_chars",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict,
        parent: "Element | None",
        number: int,
        start: int,
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = number
        self.start = start
        self.own_chars = 0

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number < self.end

    def path(self) -> list["Element"]:
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


class Page(HTMLParser):
    """A parsed page: ``elements`` in document order (body first) and text ``pieces``, with spaces between blocks."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, html: str) -> None:
        super().__init__()
        self.pieces: list[str] = []
        self.elements = [Element("body", {}, None, 0, 0)]
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self.feed(_OVERSIZED_CHAR_REF.sub("�", html))
        self.close()
        while self._open:
            self._close_innermost()

    def updatepos(self, start: int, stop: int) -> int:
        """Skip line number tracking, which is only needed for error messages."""
        return stop

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            elif tag == "body":
                self.handle_endtag("title")
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        element = Element(
            tag, dict(attributes), self._open[-1], len(self.elements), len(self.pieces)
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                pass
        elif tag == "p":
            self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        self._open[-1].own_chars += len(data.strip())

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in sibling_tags):
            nearest = next(
                node.tag
                for node in reversed(self._open)
                if node.tag in sibling_tags or node.tag in scope_tags
            )
            if nearest in sibling_tags:
                self.handle_endtag(nearest)

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        element.end, element.stop = len(self.elements), len(self.pieces)
        self._open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self.pieces.append(" ")
        return element
