"""The main text of web pages, found by where text is dense.

A page is cut into lines, one per block element, and its markup dropped. Lines in
menus, adverts and the like count as empty. The lengths of the others are summed
over a sliding window of lines. Text begins where the sums surge and ends where
they dive to nothing. Lines of articles weigh more, and short ones before a surge,
such as titles, belong to its text. A gap sets articles apart from what is around.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from galley.llm import text as tx
from galley.sources.tables import read_table

# Lines summed at each position.
WINDOW = 3
# Weight in a window at which text begins: one for each character, more in articles.
SURGE = 80
ARTICLE_WEIGHT = 2

# Comments and elements whose content is no markup; an unclosed one runs to the end.
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>"
                 r".*?(?:</\1\s*>|\Z)", re.IGNORECASE | re.DOTALL)
TAG = re.compile(r"""<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)""", re.IGNORECASE)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section
    summary table tbody tfoot thead tr ul""".split())
# Inside a line, these stand for white space.
GAPS = frozenset(["br", "td", "th", "img"])
# These have no content, or all of it.
NEVER_ASIDE = frozenset("html body area base br col embed hr img input link meta source track wbr".split())
ARTICLES = frozenset(["article", "main"])
# Never part of the text.
ASIDE = frozenset("nav aside form menu dialog button select".split())
# Page furniture outside an article; within it, they hold its title or its author.
FRAME = frozenset(["header", "footer"])

LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
# A class name, id or role marks page furniture if it is made of these words, like "cookie-notice", ...
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising adsense banner sponsor sponsored sponsors promo
    promotion sidebar nav navbar navigation menu breadcrumb breadcrumbs cookie cookies consent gdpr notice notices alert
    popup modal overlay newsletter subscribe signup login search share sharing social related recommended comment comments
    commentlist disqus replies widget widgets toolbar complementary contentinfo pagination pager""".split())
FRAME_FURNITURE = frozenset(["header", "footer", "masthead", "copyright"])
# ... and these, like "left-sidebar". With any other word it means something else: "has-sidebar", "social-policy".
BESIDE = frozenset("""left right top bottom side primary secondary site page global main mobile desktop list area box block
    bar buttons button links link icons items container wrapper wrap section form slot unit js""".split())
WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")

@dataclass
class Line:
    text: str
    in_article: bool
    link_chars: int
    links: int

    def weight(self) -> int:
        """Its length, raised in an article; nothing for a row of links outside."""
        if self.in_article:
            return ARTICLE_WEIGHT * len(self.text)
        return 0 if self.links > 1 and self.link_chars > 0.7 * len(self.text) else len(self.text)


def lines_of(page: str) -> list[Line]:
    """The page's lines in order. Those of page furniture are empty."""
    lines: list[Line] = []
    parts: list[str] = []
    link_chars = links = articles = 0
    linked = False
    skipped, depth = "", 0  # the element being skipped, and how many of its name are open

    def close() -> None:
        nonlocal link_chars, links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, articles > 0, link_chars, links))
        parts.clear()
        link_chars = links = 0

    at = 0
    page = RAW.sub(" ", page)
    tags = list(TAG.finditer(page))
    shares = _text_shares(page, tags)
    for number, tag in enumerate(tags):
        if not skipped and tag.start() > at:
            parts.append(page[at:tag.start()])
            link_chars += linked * (tag.start() - at)
        at = tag.end()
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if skipped:
            depth += (name == skipped) * (-1 if closing else 1)
            # An article never lies in page furniture: that was left unclosed.
            if depth and not (name in ARTICLES and not closing and not articles):
                continue
            skipped, depth = "", 0
            if not articles:
                lines.append(Line("", False, 0, 0))
            if closing:
                continue
        if name in BLOCKS:
            close()
        elif name in GAPS:
            parts.append(" ")
        if name == "a":
            linked = not closing
            links += linked
        if name in ARTICLES:
            outside = not articles
            articles = max(0, articles + (-1 if closing else 1))
            if outside != (not articles):
                lines += [Line("", False, 0, 0)] * WINDOW
        elif not closing and name not in NEVER_ASIDE and _furniture(
                name, tag[3], articles > 0, shares[number]):
            close()
            skipped, depth = name, 1
    if not skipped:
        parts.append(page[at:])
    close()
    return lines


def _text_shares(page: str, tags: list[re.Match]) -> list[float]:
    """For each opening tag, its element's share of the page's characters outside tags."""
    before, ends, unclosed = [0], list(range(len(tags))), {}
    for number, tag in enumerate(tags):
        start = tags[number - 1].end() if number else 0
        before.append(before[-1] + len(page[start:tag.start()].strip()))
        name = (tag[2] or "").lower()
        if not tag[1]:
            unclosed.setdefault(name, []).append(number)
        elif unclosed.get(name):
            ends[unclosed[name].pop()] = number
    total = before[-1] + len(page[tags[-1].end():].strip()) if tags else 0
    return [(before[end + 1] - before[number + 1]) / max(total, 1) for number, end in enumerate(ends)]


def _furniture(name: str, attributes: str, in_article: bool, share: float) -> bool:
    """Whether an element is page furniture by its name, or by its labels if it
    does not hold most of the page's text."""
    if name in ASIDE or name in FRAME and not in_article:
        return True
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    marks = FURNITURE if in_article else FURNITURE | FRAME_FURNITURE
    for label in " ".join(map("".join, LABEL.findall(attributes))).split():
        words = {word.lower() for word in WORDS.findall(label)}
        if words & marks and words <= marks | BESIDE:
            return share <= 0.5
    return False


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by an empty line."""
    lines = lines_of(page or "")
    weights = [line.weight() for line in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    surge = min(SURGE, max(sums, default=0))
    kept, lead, inside = [], [], False
    for line, weight, total in zip(lines, weights, sums):
        inside = total > 0 if inside else total >= surge > 0
        if not total:
            lead = []
        elif inside and weight:
            kept += [*lead, line.text]
            lead = []
        elif weight and line.in_article:
            lead.append(line.text)
    return "\n\n".join(kept)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null or empty page, or one without text, has an empty text. Repeated rows
    are repeated, pages may have any length, and an empty table gives no rows.
    """
    return (pages.select("page_id", "url", "html")
                 .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in tx.chunks(batches, "html"):
        texts = [main_text(page) for page in chunk.column("html").to_pylist()]
        yield pa.RecordBatch.from_pydict({"page_id": chunk.column("page_id"), "url": chunk.column("url"),
                                          "text": pa.array(texts, pa.string()), "n_chars": [len(t) for t in texts]})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main texts of the whole ``pages`` table."""
    return main_texts(read_table(spark, root, "pages"))
