"""Main text of web pages, found by how much text stands between tags.

A parser reads a page as a stream of events and cuts it into lines, one per
block of text. Where many characters stand between few tags, there is prose:
the ratio is smoothed over neighbouring lines and compared with a threshold, and
the part of the page that holds these lines is its main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without content, and those that run on within a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math q rp rt ruby s samp small span
    strike strong sub sup time tt u var""".split())
#: Elements before which an open paragraph ends.
BLOCKS = set("""address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hgroup main menu nav ol p pre search section table ul""".split())
IN_HEAD = set("base head link meta noscript script style template title".split())
#: Open elements that an element ends if they were left open in the same list or table; menus, forms and page headers hold no articles.
ENDS = {tag: ("head", "p") for tag in BLOCKS} | {tag: () for tag in IN_HEAD} | {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
    "article": ("head", "p", "nav", "header", "form"), "main": ("head", "p", "nav", "header", "form")}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"ul", "ol", "menu", "dl", "table", "select"}
#: Elements that are not part of an article's text.
CHROME = set("""aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg
    template textarea title video""".split())
#: Words that mark such parts when a class, id or role is one of them, or starts or ends with one.
CHROME_WORDS = set("""ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notices notification pagination popup promo promoted related replies search share sharing sidebar signup
    social sponsor sponsored subscribe subscription toolbar""".split())
#: Characters of a page that the parser gets at a time.
CHUNK = 65_536


class Part(NamedTuple):
    """An element that holds lines: what it is, what it stands in, whether its text is left out, and the article around it."""

    tag: str
    parent: int
    chrome: bool
    article: int


class Line(NamedTuple):
    text: str
    part: int
    tags: int
    linked: int


def is_chrome(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is a menu, notice, advert or the like, by its kind, its names or because it is hidden."""
    if tag in CHROME or tag == "header" and not in_article:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    names = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).lower().split()
    if tag != "article":  # its names often say what it has, such as "comments-open"
        names += [words[end] for words in (re.split("[-_]", name) for name in names) for end in (0, -1)]
    return (not CHROME_WORDS.isdisjoint(names) or not in_article and "header" in names
            or "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or "") is not None)


class PageReader(HTMLParser):
    """Collects the lines of a page and the parts that they stand in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts, self.stack, self.open, self.lines = [Part("", -1, False, -1)], [0], Counter(), []
        self.text, self.tags, self.linked, self.in_link = [], 0, 0, False
        for start in range(0, len(html), CHUNK):
            self.feed(html[start:start + CHUNK])
        self.close()
        self.end_line()

    def end_line(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.stack[-1], self.tags, self.linked))
            self.tags = 0
        self.text, self.linked = [], 0

    def end_element(self, tag: str, within: set[str] = frozenset()) -> None:
        """Ends the innermost open element of a kind with all inside it, unless one of ``within`` was opened after it."""
        if not self.open[tag]:
            return
        depth = len(self.stack) - 1
        while depth and self.parts[self.stack[depth]].tag != tag:
            depth = 0 if self.parts[self.stack[depth]].tag in within else depth - 1
        if depth:
            for part in self.stack[depth:]:
                self.open[self.parts[part].tag] -= 1
            del self.stack[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_line()
            self.in_link = False
            for ended in ENDS.get(tag, ("head",)):
                self.end_element(ended, LISTS)
        above = self.parts[self.stack[-1]]
        chrome = is_chrome(tag, dict(attrs), above.article >= 0)
        if tag in INLINE and not chrome:
            self.in_link = self.in_link or tag == "a"
            return
        outermost = tag == "article" and (above.article < 0 or self.parts[above.article].tag == "main") or tag == "main"
        self.stack.append(len(self.parts))
        self.open[tag] += 1
        self.parts.append(Part(tag, self.stack[-2], above.chrome or chrome, len(self.parts) if outermost else above.article))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.in_link = self.in_link and tag != "a"
        self.end_element(tag, BLOCKS if tag in INLINE else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.parts[self.stack[-1]].chrome:
            self.text.append(data)
            self.linked += len(data) if self.in_link else 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips ``<![...]>`` like a comment, as browsers do."""
        return self.parse_bogus_comment(i)


def prose(ratios: np.ndarray, spread: float, strictness: float) -> np.ndarray:
    """Which lines reach ``strictness`` standard deviations of the smoothed ratios; the highest always does."""
    reach = round(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    smooth, whole = (np.convolve(values, kernel)[reach:reach + len(ratios)] for values in (ratios, np.ones(len(ratios))))
    smooth /= whole
    return smooth >= min(smooth.max(), strictness * smooth.std())


def main_text(html: str, spread: float = 1.0, strictness: float = 1.0, share: float = 0.75) -> str:
    """Lines of the smallest part that holds ``share`` of all prose, widened to the article around it, without lists of links.

    Headings right before it belong to it. In a page that marks articles, only their lines count. ``spread`` is the
    standard deviation of the smoothing, in lines.
    """
    page = PageReader(html)
    lines = [line for line in page.lines if page.parts[line.part].article >= 0] or page.lines
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], float)
    dense = prose(sizes / np.maximum([line.tags for line in lines], 1), spread, strictness)
    held = np.zeros(len(page.parts))
    np.add.at(held, [line.part for line in lines], np.where(dense, sizes, 0))
    for part in range(len(held) - 1, 0, -1):
        held[page.parts[part].parent] += held[part]
    top = int(np.flatnonzero(held >= share * held[0])[-1])
    top = max(page.parts[top].article, 0) or top
    inside = np.arange(len(held)) == top
    for part in range(top + 1, len(held)):
        inside[part] = inside[page.parts[part].parent]
    tags = [page.parts[line.part].tag for line in lines]
    kept = [inside[line.part] and (is_prose or tag != "li" or line.linked < 0.5 * len(line.text))
            for line, tag, is_prose in zip(lines, tags, dense)]
    first = kept.index(True)
    while first and tags[first - 1] in HEADINGS:
        first -= 1
        kept[first] = True
    return " ".join(line.text for line, keep in zip(lines, kept) if keep)


def extract_text(pages: DataFrame, html: str = "html", column: str = "text", spread: float = 1.0, strictness: float = 1.0,
                 share: float = 0.75) -> DataFrame:
    """Adds each page's main text as ``column``, replacing one of that name; see :func:`main_text`.

    Character references are decoded, white space within a block becomes one
    space, and so does the gap between blocks. NULL, empty and text-free pages
    get an empty text. Whole pages of any length are read; repeated rows get the
    same text, and all other columns pass through unchanged.
    """
    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages_read in batches:
            yield pa.array([main_text(page or "", spread, strictness, share) for page in pages_read.to_pylist()], pa.string())

    return pages.withColumn(column, extracted(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
