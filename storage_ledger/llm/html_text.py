"""Extract the main text of web pages.

The standard library's parser streams a page's events. They become lines, one for
each block of text, with the number of tags around it. Content has much text for
each tag; the ratios are smoothed with a Gaussian along the page and split into
two clusters. A region, an article or else the innermost container, is content
unless its ratio is clearly below the upper cluster. Articles or sections side by side
are one region. If that isn't an article, the container around all content is kept
whole, however short some of its lines are, and so is text that stands directly in an
outer one; only lines of links outside the content regions are left out there. What a page marks
as navigation, advert, comment and the like is never part of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text isn't content.
_ASIDE = frozenset(
    "nav header footer aside form script style noscript template head title menu dialog button"
    " select option textarea iframe object svg canvas audio video map datalist".split()
)
#: Elements without an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Elements that run on inside a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby"
    " rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a page's head can hold; any other ends it.
_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hgroup hr main menu nav ol p pre search section table ul".split()
)
#: What may lack an end tag: the elements that end it when they start, and those it can't be ended through.
_IMPLIED_ENDS = {
    "p": (_ENDS_PARAGRAPH, frozenset("table td th caption button object template".split())),
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])),
    "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "td": (frozenset("td th tr thead tbody tfoot".split()), frozenset(["table"])),
    "th": (frozenset("td th tr thead tbody tfoot".split()), frozenset(["table"])),
    "tr": (frozenset("tr thead tbody tfoot".split()), frozenset(["table"])),
    "option": (frozenset("option optgroup".split()), frozenset(["select"])),
}
_REGIONS = frozenset("article main section div td body".split())
#: Words in a class, id or role that mark a part as something else than content.
_MARKS = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup"
    r"|modal|newsletter|subscribe|comments?|disqus|replies|respond|sidebar|side|widget|related"
    r"|recommended|share|sharing|social|nav|navbar|navigation|menu|breadcrumbs?|footer|header"
    r"|masthead|toolbar|pagination|pager|login|signup|search|complementary|contentinfo)"
)
#: A name with such a word; "has-sidebar" and the like tell of a layout.
_MARKED = re.compile(rf"(?!(?:has|no|with|without)[_-])(?:.*[_-])?{_MARKS}(?:$|[_-])", re.IGNORECASE)
_MARK = re.compile(_MARKS, re.IGNORECASE)
#: A region below the upper cluster is content too if its own ratio, without its
#: neighbours', is at least this part of the cluster's.
_LEAST_RATIO = 1 / 3
_SPACE = re.compile(r"\s+")
_SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2.0)


@dataclass
class Line:
    """A block's text, the tags met while it was read, the region it lies in, and how much of it is links."""

    text: str
    tags: int
    region: int
    linked: int = 0


def _is_marked(attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether names mark an element; in an article ids name its chapters, so only whole classes and roles do."""
    found, kinds = (_MARK.fullmatch, ("class", "role")) if in_article else (_MARKED.match, ("class", "id", "role"))
    return any(found(name) for kind, value in attrs if value and kind in kinds for name in value.split())


@dataclass
class _Element:
    """An open element; ``groups`` has the region of its articles and that of its sections."""

    tag: str = ""
    aside: bool = False
    marked: bool = False
    region: int = 0
    in_article: bool = False
    groups: dict[str, int] = field(default_factory=dict)


class _Lines(HTMLParser):
    """Collects a page's lines from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open = [_Element()]
        self.articles: dict[int, bool] = {}  # region, lies in a marked element
        self.outer: dict[int, int] = {}  # region, the one around it
        self.parts: list[str] = []
        self.tags = self.regions = self.linked = self.links = 0

    def _end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append(Line(text, max(1, self.tags), self.open[-1].region, self.linked))
            self.tags = 0
        self.parts, self.linked = [], 0

    def _close(self, tag: str, through: frozenset[str] | None = None) -> None:
        """Close the innermost open ``tag``, unless an element of ``through`` lies inside it."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._end_line()
                del self.open[depth:]
                break
            if through and self.open[depth].tag in through:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self.links += tag == "a"
        if tag not in _INLINE:
            self._end_line()
            for open_tag, (ends, through) in _IMPLIED_ENDS.items():
                if tag in ends:
                    self._close(open_tag, through)
        if self.open[-1].tag == "head" and tag not in _HEAD:
            self._close("head")
        if tag in _VOID:
            return
        outer = self.open[-1]
        aside, marked, region = outer.aside, outer.marked, outer.region
        article = tag in ("article", "main")
        if tag in _REGIONS and not outer.in_article:
            region = outer.groups.get(tag, self.regions + 1)
            self.regions = max(self.regions, region)
            self.outer[region] = outer.region
            if tag in ("article", "section"):
                outer.groups[tag] = region
            if article:
                self.articles[region], marked = marked, False
        if tag not in ("html", "body", "article", "main"):
            marked = marked or _is_marked(attrs, outer.in_article)
        hidden = any(name == "hidden" for name, _ in attrs)
        inner_header = tag == "header" and outer.in_article
        aside = aside or hidden or (tag in _ASIDE and not inner_header)
        self.open.append(_Element(tag, aside, marked, region, outer.in_article or article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.links -= tag == "a" and self.links > 0
        if tag not in _INLINE:
            self._end_line()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close("head")
        if not (self.open[-1].aside or self.open[-1].marked):
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0

    def close(self) -> None:
        super().close()
        self._end_line()


def page_lines(html: str) -> tuple[list[Line], _Lines]:
    """The lines of a page outside the parts marked as no content, and its parser.

    An article in a marked element stays if it is the page's main part: no other
    article has text, and there is less text outside.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    inside = [line for line in parser.lines if parser.articles.get(line.region)]
    outside = [line for line in parser.lines if not parser.articles.get(line.region)]
    other = any(line.region in parser.articles for line in outside)
    if other or sum(len(line.text) for line in inside) <= sum(len(line.text) for line in outside):
        return outside, parser
    return parser.lines, parser


def content_regions(lines: list[Line]) -> set[int]:
    """The regions in the upper cluster of smoothed ratios, or not clearly below it."""
    ratios = np.array([len(line.text) / line.tags for line in lines])
    padded = np.pad(ratios, 2, mode="edge")
    smooth = np.convolve(padded, _SMOOTHING / _SMOOTHING.sum(), mode="valid")
    sizes = np.array([len(line.text) for line in lines], dtype=float)
    numbers, region = np.unique([line.region for line in lines], return_inverse=True)
    mean = np.bincount(region, smooth * sizes) / np.bincount(region, sizes)
    own = np.bincount(region, ratios * sizes) / np.bincount(region, sizes)
    low, high = mean.min(), mean.max()
    while low < high:
        near_high = np.abs(mean - high) <= np.abs(mean - low)
        centres = mean[~near_high].mean(), mean[near_high].mean()
        if centres == (low, high):
            return set(numbers[near_high | (own >= _LEAST_RATIO * high)].tolist())
        low, high = centres
    return set(numbers.tolist())


def _around(region: int, outer: dict[int, int]) -> list[int]:
    """The region and all around it, from the inside out."""
    found = [region]
    while found[-1] in outer and outer[found[-1]] != found[-1]:
        found.append(outer[found[-1]])
    return found


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, joined by a blank."""
    lines, page = page_lines(html or "")
    if not lines:
        return ""
    content = content_regions(lines)
    paths = {region: _around(region, page.outer) for region in {line.region for line in lines}}
    shared = set.intersection(*(set(paths[region]) for region in content))
    container = next((region for region in paths[min(content)] if region in shared), 0)
    beside: set[int] = set()
    if container not in page.articles:  # Text beside an article is no part of it.
        container, beside = page.outer.get(container, container), shared
    return " ".join(
        line.text for line in lines
        if line.region in content
        or (2 * line.linked < len(line.text) and (container in paths[line.region] or line.region in beside))
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page.

    A null or empty page, and one without content, has an empty text. Character
    references are decoded, white space inside a block becomes one blank, and
    nothing of a content region is cut or left out. Other columns are ignored.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [main_text(html) for html in batch.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                    names=["page_id", "url", "text"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string"
    )
