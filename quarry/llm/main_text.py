"""The main text of web pages, found by rules on their blocks of text.

First pass: every block is judged by its length, by how much of it is links and
by how many of its words are stop words. Long running text is good, lists of
links are bad. What stands in menus, footers, adverts and the like is bad by
its place, unless that place holds most of what the page says: frameworks put
whole pages into a form, and layouts are named after the sidebar they lack.
Second pass: blocks too short to tell, such as headings or one-word paragraphs,
take the label of the nearest decided block around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Comments, beginnings of elements whose content is no text, and single tags with their attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|canvas|head|title|textarea|select|button)\b[^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Tags at which an element without text ends if it is never closed.
NEXT_BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|p|pre|section|"
    r"table|tbody|td|th|tr|ul)(?=[\s/>])",
    re.IGNORECASE,
)
#: Elements that cannot hold another of their kind: a second one shows that the first was not closed.
NEVER_NESTED = frozenset(("select", "button"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Parts of a page around its article, by element, role, and words in class or id.
OUTSIDE = frozenset("nav header footer aside form dialog menu".split())
ARTICLE = frozenset("article main".split())
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
OUTSIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header masthead menu nav navbar navigation newsletter notice pagination popup promo promoted recommended related search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, words that also name the layout around an article, and words for what readers write.
LAYOUT_WORDS = frozenset("banner footer header masthead menu nav navbar navigation search share sharing sidebar social toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments disqus".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
STOP_WORDS = frozenset(
    "a about after all an and are as at be been but by can for from had has have he her his i if in into is it its more no not of on one or "
    "she so than that the their there they this to up was we were what when which who will with would you "
    "aber als am an auch auf aus bei bin bis das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist mit nach nicht "
    "noch nur oder sein sich sie sind so über um und uns von vor war was wie wir wird zu zum zur "
    "al como con de del el en era es esta este fue ha la las lo los más me mi muy no nos o para pero por que se si sin sobre su sus un una y ya "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui sa se ses son "
    "sur un une vous".split()
)
#: Characters from which on a block can be judged alone, share of stop words in running text, share of links in lists of links.
LONG, RUNNING, LINKED = 80, 0.08, 0.5
#: A page with a smaller share of stop words is in a language that the list does not cover.
KNOWN = 0.02


@dataclass
class Block:
    text: str
    linked: int
    #: 0 outside articles, else the number of the article; and whether the block stands in a part around it.
    article: int
    outside: bool
    #: Where the tag of that part is, if the part may turn out to hold the article; else -1.
    part: int = -1

    def linking(self) -> bool:
        return self.linked > LINKED * len(self.text)

    def stop_words(self) -> tuple[int, int]:
        """How many words are stop words, and how many words there are."""
        found = self.text.lower().split()
        return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in found), len(found)

    def good(self, known: bool) -> bool | None:
        """The verdict on the block alone; None if it is too short to tell. Stop words count if the language is ``known``."""
        if self.outside or self.linking():
            return False
        if len(self.text) < LONG:
            return None
        stop, n = self.stop_words()
        return True if not known or stop >= RUNNING * n else None if self.article else False


def known_language(found: list[Block]) -> bool:
    """Whether the long blocks of a page have more than a few stop words."""
    counts = [b.stop_words() for b in found if len(b.text) >= LONG and not b.outside and not b.linking()]
    return sum(stop for stop, _ in counts) >= KNOWN * sum(n for _, n in counts)


class Hidden:
    """Finds where elements without text end in a page. Each closing tag is searched for once."""

    def __init__(self, page: str) -> None:
        self.page = page
        self.closings: dict[str, tuple[int, int]] = {}

    def end(self, name: str, start: int) -> int:
        """The end of an element whose content begins at ``start``."""
        closing = self.closings.get(name, (-1, -1))
        if closing[0] < start:
            found = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(self.page, start)
            closing = self.closings[name] = found.span() if found else (len(self.page) + 1, -1)
        closed = closing[1] >= 0
        if closed and name in NEVER_NESTED:
            closed = not re.compile(rf"<{name}\b", re.IGNORECASE).search(self.page, start, closing[0])
        if closed:
            return closing[1]
        if name == "head":
            return start  # What it may hold is hidden by itself.
        block = NEXT_BLOCK.search(self.page, start)
        return block.start() if block else len(self.page)


def blocks(page: str, kept: Container[int] = ()) -> Iterator[Block]:
    """The blocks of text in a page, in order. Tags that are never closed end with the page or where an article begins.

    ``kept`` has the places of tags that do not begin a part around the article, whatever they are.
    """
    parts: list[str] = []
    linked, in_link, article, articles, inside, skipping, depth, at = 0, False, 0, 0, 0, "", 0, 0
    why, part = "", -1

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(text, linked, article, bool(skipping), part if skipping and why == "layout" else -1)
        parts.clear()
        linked = 0

    hidden = Hidden(page)
    while tag := MARKUP.search(page, at):
        if tag.start() > at:
            parts.append(piece := page[at : tag.start()])
            linked += len(piece) if in_link else 0
        at = hidden.end(tag[1].lower(), tag.end()) if tag[1] else tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing = bool(tag[2])
        if name in INLINE and name != skipping:
            in_link = not closing if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            if closing or name in VOID or not (tag[4] and _outside(name, tag[4], article)):
                continue
        yield from block()
        in_link = False
        if name in ARTICLE:
            if closing:
                inside = max(0, inside - 1)
                article = article if inside else 0
            else:
                inside, skipping = inside + 1, "" if skipping != "aside" and why != "comments" else skipping
                if inside == 1:
                    article = articles = articles + 1
        if skipping:
            if name == skipping:
                depth += -1 if closing else 1
                skipping = skipping if depth else ""
        elif not closing and name not in VOID and name not in ARTICLE and tag.start() not in kept and (why := _outside(name, tag[4], article)):
            skipping, depth, part = name, 1, tag.start()
    parts.append(page[at:])
    yield from block()


def _outside(name: str, attributes: str, article: int) -> str:
    """Why an element holds a part around the article: "comments", "layout" if that may be wrong, "other", or "" if it does not.

    An article's own header has its title.
    """
    if name in OUTSIDE and not (name == "header" and article):
        return "layout" if name == "form" else "other"
    if "=" not in attributes or name in ("body", "html"):
        return ""
    words: set[str] = set()
    for found in ATTRIBUTE.finditer(attributes):
        words.update(re.split(r"[^a-z0-9]+", (found[2] or found[3] or found[4] or "").lower()))
    words = OUTSIDE_WORDS & (words - {"header"} if article else words)
    return "" if not words else "comments" if words & COMMENT_WORDS else "layout" if words <= LAYOUT_WORDS else "other"


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page, after parts that hold most of its text have been taken for what they are."""
    kept: set[int] = set()
    while True:
        found, sizes = [*blocks(page, kept)], Counter()
        for b in found:
            if not b.linking() and (b.part >= 0 or not b.outside):
                sizes[b.part] += len(b.text)
        largest = max(sizes, key=sizes.__getitem__, default=-1)
        if largest < 0 or 2 * sizes[largest] <= sizes.total():
            return found
        kept.add(largest)


def main_text(page: str) -> str:
    """The good blocks of a page, joined by an empty line.

    A short block in an article looks at the blocks of this article only, and is
    good if none of them is decided. Of two equally near neighbours a good one counts.
    Where a page has no good block at all, all that could not be told are its text.
    """
    found = page_blocks(page)
    known = known_language(found)
    labels = [b.good(known) for b in found]
    inside: dict[int, list[int]] = {}
    for i, block in enumerate(found):
        if block.article and not block.outside:
            inside.setdefault(block.article, []).append(i)
    for places in inside.values():
        for i, label in zip(places, inherited([labels[i] for i in places], otherwise=True), strict=True):
            labels[i] = label
    final = inherited(labels, otherwise=False) if any(labels) else [label is None for label in labels]
    return "\n\n".join(b.text for b, good in zip(found, final, strict=True) if good)


def inherited(labels: list[bool | None], otherwise: bool) -> list[bool]:
    """``labels`` with each None replaced by the nearest label, ``otherwise`` if there is none."""
    n = len(labels)
    before, after = [-1] * n, [n] * n
    for i in range(n):
        before[i] = i if labels[i] is not None else before[i - 1] if i else -1
    for i in reversed(range(n)):
        after[i] = i if labels[i] is not None else after[i + 1] if i + 1 < n else n
    out = []
    for i, (b, a) in enumerate(zip(before, after, strict=True)):
        near = [j for j in (b, a) if 0 <= j < n]
        least = min((abs(i - j) for j in near), default=0)
        out.append(any(labels[j] for j in near if abs(i - j) == least) if near else otherwise)
    return out


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    A null or empty page, or one without main text, has an empty text. Repeated
    rows are treated alike. Other columns are not read. No shuffle.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, data_dir, "pages"))
