"""Extract the main text of a web page using text-to-tag ratios (Weninger, Hsu and Han, 2010).

The standard library's HTML parser splits a page into lines, one per text block. A line's ratio is
its number of characters per tag, excluding link text and boilerplate. The ratios are smoothed with a
Gaussian kernel and split into low- and high-density clusters at the optimal threshold. High-density
lines identify the content region, which is expanded to the enclosing element so that an article
keeps its headings and short paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from martsync.llm.expressions import sanitize_text
from martsync.llm.workers import make_arrow_udf

SIGMA = 1.5
KERNEL = np.exp(-0.5 * (np.arange(-4, 5) / SIGMA) ** 2)
# Score multiplier for a region containing the page title, applied when selecting the main region.
TITLE_WEIGHT = 4

# HTML tags grouped by function.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header "
        "hgroup hr legend li menu nav ol p pre search summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav search select textarea".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe topbar widget widgets".split()
)
# Modifier classes such as has-sidebar or tag-cookies do not make an element boilerplate.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# These markers also appear on layout wrappers around the article, which are recognised by containing the title.
WRAPPER_MARKERS = frozenset("form sidebar widget".split())
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]\w*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with each page's ``main_text``, keeping all other columns.

    This is a row-wise transformation with no shuffle. Duplicates are kept and empty input stays empty.
    """
    return pages_df.withColumn("text", main_text("html"))


def main_text(html: Column | str) -> Column:
    """Return the article text of a full page, with blocks trimmed and space-joined in document order.

    Character references are decoded. Null pages and pages without content yield an empty string.
    Malformed HTML is parsed on a best-effort basis, and plain text is treated as content. Ties
    between regions go to the earlier one. Long pages are never truncated.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(page_text, pages.to_pylist()), pa.string())

    return make_arrow_udf(extract_batch, "string")(sanitize_text(html))


def page_text(html: str) -> str:
    parser = HtmlLineParser()
    parser.feed(html)
    parser.close()
    return " ".join(line.text for line in _select_content_lines(parser.lines))


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines it spans.

    ``container`` is the nearest sectioning ancestor, including the element itself. ``story`` is the
    outermost enclosing article, falling back to the main element.
    """

    tag: str
    parent: Element | None
    first: int
    end: int | None = None
    classes: str | None = None
    marks: frozenset[str] = frozenset()
    furniture: bool = False
    story_header: bool = False
    container: Element | None = None
    story: Element | None = None

    @property
    def is_page(self) -> bool:
        return self.tag in ("", "body")

    def is_like(self, other: Element) -> bool:
        return (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )


@dataclass(slots=True)
class Line:
    text: str
    chars: int
    tags: int
    block: Element


class HtmlLineParser(HTMLParser):
    """Parses a page into lines. Boilerplate lines have a tag count but no text."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        root = Element("", None, 0)
        root.container = root
        self._open, self._blocks = [root], [root]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._chars = self._tags = 0
        self._has_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while (
                current_tag := self._blocks[-1].tag
            ) == "p" or tag in IMPLICITLY_CLOSED_BY.get(current_tag, ()):
                self._close(current_tag)
        elif tag == "br":
            self._parts.append(" ")
        self._tags += 1
        if tag not in VOID_TAGS:
            element = self._element(tag, dict(attrs))
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        num_chars = len(data.strip())
        self._has_text |= num_chars > 0
        if not self._open[-1].furniture:
            self._parts.append(data)
            self._chars += 0 if self._open_tags["a"] else num_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as a browser does; some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        element = Element(
            tag, parent, len(self.lines), classes=attrs.get("class"), story=parent.story
        )
        element.container = element if tag in CONTAINER_TAGS else parent.container
        is_main = tag == "main" or attrs.get("role") == "main"
        if (
            is_main
            or tag == "article"
            and (parent.story is None or parent.story.tag != "article")
        ):
            element.story = element

        # Ignore attributes inside code blocks, where a class such as "comment" is just syntax highlighting.
        element.marks = frozenset(
            _get_boilerplate_markers(tag, {} if self._open_tags["pre"] else attrs)
        )
        if element.marks == {"header"} and parent.story and not parent.furniture:
            element.story_header = True
        elif not element.marks:
            element.story_header = parent.story_header
        if tag == "h1":
            self._clear_wrappers()
        is_title = tag in HEADING_TAGS and element.story_header
        element.furniture = not is_title and bool(
            element.marks or parent.furniture and not is_main
        )
        return element

    def _clear_wrappers(self) -> None:
        boilerplate_ancestors = list(
            takewhile(attrgetter("furniture"), reversed(self._open))
        )
        if all(element.marks <= WRAPPER_MARKERS for element in boilerplate_ancestors):
            for element in boilerplate_ancestors:
                element.furniture = False

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._end_line()
                self._blocks.pop()
            element.end = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._has_text:
            text = " ".join("".join(self._parts).split())
            self.lines.append(
                Line(text, min(self._chars, len(text)), self._tags, self._blocks[-1])
            )
            self._tags = 0
        self._parts, self._chars, self._has_text = [], 0, False


def _get_boilerplate_markers(tag: str, attrs: dict[str, str | None]) -> set[str]:
    """Return all boilerplate markers found in an element's tag and attributes."""
    markers = {tag} if tag in BOILERPLATE_TAGS or tag in NON_TEXT_TAGS else set()
    if not attrs or tag in ("html", "body", "main", "h1"):
        return markers
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    ):
        markers.add("hidden")
    markers |= {attrs.get("role")} & BOILERPLATE_ROLES
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(name)}
        if not tokens & MODIFIER_KEYWORDS:
            markers |= tokens & BOILERPLATE_KEYWORDS
    return markers


def detect_dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Split the smoothed ratios into two clusters and return a mask of the lines in the upper one.

    The threshold minimises within-cluster variance (Otsu's method). Clustering uses a log scale so
    that one very long paragraph does not form its own cluster. A zero is always included so that a
    page containing only content is not split in two.
    """
    padding = len(KERNEL) // 2
    smoothed = np.convolve(ratios, KERNEL) / np.convolve(np.ones(len(ratios)), KERNEL)
    log_ratios = np.log1p(smoothed[padding:-padding])
    thresholds = np.sort(np.append(log_ratios, 0.0))
    num_below = np.arange(1, len(thresholds))
    between_variance = (
        num_below * thresholds.mean() - thresholds.cumsum()[:-1]
    ) ** 2 / (num_below * (len(thresholds) - num_below))
    return (log_ratios > thresholds[between_variance.argmax()]) & (ratios > 0)


def _select_content_lines(lines: list[Line]) -> list[Line]:
    if not any(line.chars for line in lines):
        return []
    ratios = np.array([line.chars / max(line.tags, 1) for line in lines])
    region_scores: Counter[Element] = Counter()
    for idx in np.flatnonzero(
        detect_dense_lines(ratios) | (ratios == ratios.max())
    ).tolist():
        region_scores[_get_enclosing_region(lines[idx])] += lines[idx].chars
    return [
        line
        for line in lines[_find_main_span(lines, region_scores)]
        if line.text and not _is_link_list(line)
    ]


def _find_main_span(lines: list[Line], region_scores: Counter[Element]) -> slice:
    """Return the line range covering the top-scoring region, its matching siblings and preceding headings."""
    candidates = [region for region in region_scores if region.story] or list(
        region_scores
    )
    title_regions = {
        _get_enclosing_region(line)
        for line in lines
        if line.block.tag == "h1" and line.chars
    }
    best = max(
        candidates,
        key=lambda region: region_scores[region]
        * (TITLE_WEIGHT if region in title_regions else 1),
    )
    if best.is_page:
        line_indices = [
            idx for idx, line in enumerate(lines) if line.block.container is best
        ]
        return slice(line_indices[0], line_indices[-1] + 1)

    outer = best.parent.container
    if (
        best.tag != "article"
        and best not in title_regions
        and outer in title_regions
        and not outer.is_page
    ):
        return slice(outer.first, outer.end)
    siblings = [
        region
        for region in candidates
        if region.is_like(best) and not _is_teaser(lines, region, best)
    ]
    start = siblings[0].first
    while (
        best not in title_regions
        and start
        and lines[start - 1].block.tag in HEADING_TAGS
        and lines[start - 1].chars
    ):
        start -= 1
    return slice(start, siblings[-1].end)


def _is_teaser(lines: list[Line], region: Element, main_region: Element) -> bool:
    """Return whether ``region`` is a one-line article with a linked heading, unless ``main_region`` also has such a heading."""

    def has_linked_heading(element: Element) -> bool:
        first_line = lines[element.first]
        return (
            first_line.block.tag in HEADING_TAGS
            and bool(first_line.text)
            and not first_line.chars
        )

    if (
        region.tag != "article"
        or not has_linked_heading(region)
        or has_linked_heading(main_region)
    ):
        return False
    return sum(line.chars > 0 for line in lines[region.first : region.end]) == 1


def _get_enclosing_region(line: Line) -> Element:
    """Return the content region enclosing a line. A single-line div is treated as a paragraph."""
    container = line.block.container
    content_root = line.block.story
    if content_root and content_root.tag == "article":
        return content_root
    is_paragraph = (
        container is line.block
        and container.tag == "div"
        and container.end == container.first + 1
    )
    return (
        container.parent.container
        if is_paragraph and not container.parent.container.is_page
        else container
    )


def _is_link_list(line: Line) -> bool:
    is_prose = (
        line.block.tag in HEADING_TAGS
        or line.block.tag == "p"
        and line.block.story is not None
    )
    return 4 * line.chars < len(line.text) and not is_prose
