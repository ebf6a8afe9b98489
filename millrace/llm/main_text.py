"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, weighted up when little of the text is in links. Its *density sum* is
the total density of its children, and is highest for the element containing the article's paragraphs. The minimum
density on the path from the body to that element is the threshold for including other parts of the article.

Density alone can't distinguish an article from a long cookie notice or comment, so elements that the markup
identifies as boilerplate are excluded first.
"""

import re
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from millrace.llm.columns import apply_arrow_udf, text_or_empty
from millrace.llm.page_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)

# Tags that render no body text, followed by the tags, roles and class/id words that indicate boilerplate.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar signup social sponsor sponsored subscribe widget".split()
)
_CONTENT_WORDS = frozenset("article entry post story".split())
# Headings that introduce a boilerplate section.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)|related (articles|posts|stories)"
)
_SHORT_HEADING_PIECES = 8
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# A container is a menu if it has multiple links that make up at least this fraction of its text.
_MENU_LINK_RATIO = 0.7
# An additional subtree needs the main subtree's class or, if that lacks the headline, this fraction of its density sum.
_PART_RATIO = 0.5
# The container around the headline is the article if it reaches this fraction of the maximum density sum.
_ARTICLE_RATIO = 0.25


def _is_ignored(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _IGNORED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_declared_content(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def _get_boilerplate_markers(element: Element) -> set[str]:
    attributes = element.attributes
    class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    words = set(map(str.lower, _NAME_WORDS.findall(class_and_id)))
    markers = _BOILERPLATE_WORDS & (
        words - {"header"} if words & _CONTENT_WORDS else words
    )
    return {
        *markers,
        *_BOILERPLATE_TAGS & {element.tag},
        *_BOILERPLATE_ROLES & {attributes.get("role")},
    }


def _find_boilerplate(elements: list[Element]) -> list[Element]:
    """Return the outermost elements that the markup identifies as boilerplate."""
    chars = [
        0 if element.tag in _IGNORED_TAGS else element.own_chars for element in elements
    ]
    has_headline = [element.tag in ("h1", "main") for element in elements]
    for element in reversed(elements[1:]):
        chars[element.parent.number] += chars[element.number]
        has_headline[element.parent.number] |= has_headline[element.number]

    boilerplate, index, content_end = [], 1, 0
    while index < len(elements):
        element = elements[index]
        if (
            element.attributes
            or element.tag in _IGNORED_TAGS
            or element.tag in _BOILERPLATE_TAGS
        ):
            markers = _get_boilerplate_markers(element)
            # An article can have its own header, and some sites wrap the whole page in a form or a "has-sidebar" class.
            is_article_header = markers == {"header"} and index < content_end
            wraps_page = (
                has_headline[index] or markers == {"form"} and not has_headline[0]
            ) and (2 * chars[index] > chars[0])
            is_article = has_headline[index] and _is_declared_content(element)
            if (
                _is_ignored(element)
                or markers
                and not (is_article_header or wraps_page or is_article)
            ):
                boilerplate.append(element)
                index = element.end
                continue
        if _is_declared_content(element):
            content_end = max(content_end, element.end)
        index += 1
    return boilerplate


def _find_boilerplate_by_heading(page: Page) -> list[Element]:
    """Return the containers that start with a boilerplate heading such as "3 comments"."""
    headings = (
        node
        for node in page.elements
        if node.tag in HEADING_TAGS and node.number == node.parent.number + 1 > 1
    )
    return [
        heading.parent
        for heading in headings
        if heading.tag != "h1"
        and heading.stop - heading.start <= _SHORT_HEADING_PIECES
        and _BOILERPLATE_HEADING.fullmatch(
            "".join(page.pieces[heading.start : heading.stop]).strip().lower()
        )
    ]


def _outermost(elements: list[Element]) -> list[Element]:
    outermost = []
    for element in sorted(elements, key=lambda element: element.number):
        if not outermost or not outermost[-1].holds(element):
            outermost.append(element)
    return outermost


class _Densities:
    """Composite text ``density`` and ``density_sum`` for each element, indexed by element number."""

    def __init__(self, elements: list[Element], excluded: list[Element]) -> None:
        ends = [0, *(element.end for element in excluded)]
        starts = [*(element.number for element in excluded), len(elements)]
        self.elements = [
            element
            for end, start in zip(ends, starts)
            for element in elements[end:start]
        ]
        self.chars, self.tags, self.link_chars, self.links = (
            [0] * len(elements) for _ in range(4)
        )
        for element in reversed(self.elements):
            index = element.number
            self.chars[index] += element.own_chars
            if element.tag == "a" and "href" in element.attributes:
                self.link_chars[index] = self.chars[index]
                self.links[index] += 1
            if element.parent:
                parent_index = element.parent.number
                self.chars[parent_index] += self.chars[index]
                self.tags[parent_index] += self.tags[index] + 1
                self.link_chars[parent_index] += self.link_chars[index]
                self.links[parent_index] += self.links[index]

        self._page_link_share = self.link_chars[0] / (self.chars[0] or 1)
        self.density = list(
            map(self._composite, self.chars, self.tags, self.link_chars, self.links)
        )
        self.density_sum = [0.0] * len(elements)
        for element in self.elements:
            # Text directly inside a container counts as an additional child.
            if element.own_chars and element.tag in CONTAINER_TAGS:
                self.density_sum[element.number] += self._composite(
                    element.own_chars, 0, 0, 0
                )
            if element.parent:
                self.density_sum[element.parent.number] += self.density[element.number]

    def _composite(self, chars: int, tags: int, link_chars: int, links: int) -> float:
        if not chars:
            return 0.0
        tags = tags or 1
        plain_chars = chars - link_chars or 1
        link_chars = link_chars or 1
        base = log(chars / plain_chars * link_chars + self._page_link_share * chars + e)
        return (
            chars / tags * max(log(chars / link_chars * tags / (links or 1), base), 0.0)
        )

    def is_menu(self, element: Element) -> bool:
        index = element.number
        is_link_heavy = (
            self.links[index] > 1
            and self.link_chars[index] >= _MENU_LINK_RATIO * self.chars[index]
        )
        return (
            is_link_heavy
            and element.tag in CONTAINER_TAGS
            and not _is_declared_content(element)
        )

    def plain_chars(self, element: Element) -> int:
        return self.chars[element.number] - self.link_chars[element.number]

    def peaks(self) -> dict[int, Element]:
        """Map each element number to the container with the highest density sum in its subtree, if there is one."""
        peaks = {}
        for element in reversed(self.elements):
            peak = peaks.get(element.number)
            if element.tag in CONTAINER_TAGS and (
                not peak or self.weight(element) >= self.weight(peak)
            ):
                peak = peaks[element.number] = element
            if peak and element.parent:
                peaks[element.parent.number] = max(
                    peak, peaks.get(element.parent.number, peak), key=self.weight
                )
        return peaks

    def weight(self, element: Element) -> float:
        return self.density_sum[element.number]


def _find_main_subtree(
    densities: _Densities, peaks: dict[int, Element], headline: Element | None
) -> Element:
    """Return the subtree with the highest density sum, or a short article outscored by the surrounding content."""
    densest = peaks[0]
    if headline:
        containers = (node for node in headline.path() if node.tag in CONTAINER_TAGS)
        article = next(
            (
                node
                for node in containers
                if densities.plain_chars(node) >= 2 * densities.chars[headline.number]
            ),
            densest,
        )
        return (
            article
            if article.parent
            and densities.weight(article) >= _ARTICLE_RATIO * densities.weight(densest)
            else densest
        )
    child_peaks = [
        peaks[child.number]
        for child in densities.elements
        if child.parent is densest and child.number in peaks
    ]
    inner = max(child_peaks, key=densities.weight, default=densest)
    return (
        inner
        if not densest.parent
        and 3 * densities.plain_chars(inner) >= 2 * densities.plain_chars(densest)
        else densest
    )


def _find_content_subtrees(densities: _Densities) -> list[Element]:
    """Return the subtrees that make up the article, in document order."""
    peaks = densities.peaks()
    headline = next(
        (element for element in densities.elements if element.tag == "h1"), None
    )
    main = _find_main_subtree(densities, peaks, headline)
    path = main.path()
    # The densest subtree may be a long list or quotation inside a declared article, or a wrapper around a short one.
    if declared := next(filter(_is_declared_content, path), None):
        return [declared]
    nested = [
        node
        for node in densities.elements
        if _is_declared_content(node) and main.holds(node)
    ]
    if (
        nested
        and nested[0].holds(nested[-1])
        and 4 * densities.chars[nested[0].number] >= densities.chars[main.number]
    ):
        return nested[:1]

    threshold = min(densities.density[element.number] for element in path)
    ancestors = set(path[1:])
    subtrees = [main]
    main_class = main.attributes.get("class")
    has_headline = bool(headline) and main.holds(headline)
    for element in densities.elements:
        if (
            element.parent not in ancestors
            or element.holds(main)
            or has_headline
            and element.number < main.number
        ):
            continue
        if element.tag in PARAGRAPH_TAGS:
            is_content_sibling = (
                element.parent is main.parent
                and main.parent.parent
                and not has_headline
            )
            if (is_content_sibling or element is headline) and densities.density[
                element.number
            ] > 0:
                subtrees.append(element)
        elif densities.density[element.number] >= threshold and (
            peak := peaks.get(element.number)
        ):
            meets_ratio = not has_headline and densities.weight(
                peak
            ) >= _PART_RATIO * densities.weight(main)
            if meets_ratio or main_class and peak.attributes.get("class") == main_class:
                subtrees.append(peak)
    return _outermost(subtrees)


def extract(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    boilerplate = _outermost(
        [*_find_boilerplate(page.elements), *_find_boilerplate_by_heading(page)]
    )
    densities = _Densities(page.elements, boilerplate)
    subtrees = _find_content_subtrees(densities)
    protected = {
        ancestor
        for subtree in subtrees
        if not densities.is_menu(subtree)
        for ancestor in subtree.path()
    }
    menus = [
        element
        for element in densities.elements
        if densities.is_menu(element) and element not in protected
    ]
    for element in _outermost([*boilerplate, *menus]):
        page.pieces[element.start : element.stop] = [""] * (
            element.stop - element.start
        )
    return " ".join(
        " ".join(
            "".join(page.pieces[subtree.start : subtree.stop]) for subtree in subtrees
        ).split()
    )


def main_text(spark: SparkSession, html: Column | str) -> Column:
    """Return a page's article text, with character references decoded and words and blocks separated by one space.

    Null input and pages without an article produce an empty string. Text without markup is treated as the article.
    Ties in density sum go to the outer subtree, then to the earlier one.
    """

    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract, pages.to_pylist()), pa.string())

    return apply_arrow_udf(spark, extract_main_text, "string", text_or_empty(html))


def with_main_text(
    pages: DataFrame, html: str = "html", name: str = "text"
) -> DataFrame:
    """Add the ``main_text`` of column ``html`` as ``name``, overwriting any existing column with that name.

    All rows are preserved, including duplicates, and pages are never truncated. No shuffle is required.
    """
    return pages.withColumn(name, main_text(pages.sparkSession, html))
