"""Main text of web pages by the maximum-scoring subsequence.

A page is a run of words and tags. Words score above 0 and tags below, by
weights learned from pages whose markup names their article. One linear scan
finds the contiguous region with the greatest sum, which is the main text.
The same pages teach which class, id and role names mark menus, adverts and other
furniture. Its words don't count and are left out where it stands in the region.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.tables import read_table

#: Labelled pages that the weights are learned from, and the longest of them in characters.
SAMPLE, LONGEST = 1000, 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|title|textarea|select|iframe|object)(?![\w:-])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>"
    r"|<[/!?][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements that never hold main text, unless they hold most of the page.
_NEVER = frozenset("nav aside form button footer menu dialog label fieldset".split())
#: Words in the class, id or role of elements that rarely hold main text. Labelled pages add to them and overrule them.
FURNITURE = (
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice popup modal "
    "newsletter subscribe signup login comment comments commentlist disqus reply replies respond sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead topbar toolbar share sharing social related recommended widget pagination pager search contentinfo complementary"
).split()
#: Pages that a word of ``FURNITURE`` counts for, and the log odds below which a word marks furniture.
_PRIOR, _MARKED = 20, -2.0
#: A name with one of these tells how the page is laid out, such as has-sidebar or comments-open.
_STATES = frozenset("has no with without is open opened closed enabled disabled hidden visible active free on off".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Tags that can stand in a head, besides elements that are left out whole; any other tag ends it.
_HEAD = frozenset("meta link base".split())
_ARTICLE = frozenset(("article", "main"))
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)


@dataclass(slots=True)
class Piece:
    """A tag, or the text between two tags."""

    tag: str
    text: str = ""
    words: int = 0
    element: int = 0


@dataclass(slots=True)
class Element:
    """A block element: its pieces are ``first`` to ``last`` - 1, its words those between two running counts."""

    tag: str
    names: frozenset[str]
    parent: int
    first: int
    words_before: int
    last: int = 0
    words_upto: int = 0

    def holds(self, other: Element) -> bool:
        return self.first <= other.first and other.last <= self.last


def names_in(attributes: str) -> frozenset[str]:
    """Lower-case words in the class, id, role and label of a tag; names that state a layout give none."""
    found = set()
    for mark in _MARKS.finditer(attributes):
        for name in mark[1].strip("\"'").split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if _STATES.isdisjoint(parts):
                found.update(parts)
    return frozenset(found)


def read_page(page: str) -> tuple[list[Piece], list[Element]]:
    """Tags and texts in page order, and the elements around them; the first element is the page.

    An end tag closes all that was opened since its start tag.
    """
    found: list[Piece] = []
    elements = [Element("", frozenset(), -1, 0, 0)]
    stack, words, head = [0], 0, False

    def close(depth: int) -> None:
        for i in stack[depth:]:
            elements[i].last, elements[i].words_upto = len(found), words
        del stack[depth:]

    for token in _TOKEN.finditer(page):
        name = token[3]
        if name is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                text = html.unescape(text) if "&" in text else text
                found.append(Piece("", text, len(text.split()), stack[-1]))
                words += found[-1].words
            continue
        name = name.lower()
        if name == "head":
            head = not token[2]
            continue
        if head:
            if name in _HEAD:
                continue
            head = False
        if token[2]:
            found.append(Piece(name, element=stack[-1]))
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag == name:
                    close(depth)
                    break
        else:
            if name not in _VOID and name not in _INLINE and name != "p":
                names = names_in(token[4]) if token[4] and name not in ("html", "body") else frozenset()
                elements.append(Element(name, names, stack[-1], len(found), words))
                stack.append(len(elements) - 1)
            found.append(Piece(name, element=stack[-1]))
    close(0)
    return found, elements


def _log_odds(inside: Counter, outside: Counter) -> dict[str, float]:
    return {x: math.log((inside[x] + 1) / (outside[x] + 1)) for x in inside | outside}


@dataclass
class PageWeights:
    """Scores of a word and of each tag, and the log odds that an element with a name holds the article.

    ``other`` is for tags that no labelled page had; unknown names say nothing.
    """

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other: float = -1.0
    names: dict[str, float] = field(default_factory=lambda: _log_odds(Counter(), Counter(dict.fromkeys(FURNITURE, _PRIOR))))

    @classmethod
    def learn(cls, pages: Iterable[str]) -> PageWeights:
        """Weights from pages whose markup names their article.

        Names count for the article where their element is or holds it, against
        it where they stand apart. A word scores between 0.1 and 1 and a tag
        between -1 and -0.1, by their log odds of standing inside an article: a
        link of one or two words scores below 0, a sentence above.
        """
        start = cls()
        inside, outside = Counter(), Counter()
        holds, apart = Counter(), Counter(dict.fromkeys(FURNITURE, _PRIOR))
        for page in pages:
            found, elements = read_page(page)
            never = start.furniture(elements)
            articles = _articles(elements, never)
            if not articles:
                continue
            for element in elements:
                if any(element.holds(a) for a in articles):
                    holds.update(element.names)
                elif not any(a.holds(element) for a in articles):
                    apart.update(element.names)
            within = [any(a.holds(e) for a in articles) and not n for e, n in zip(elements, never)]
            for piece in found:
                (inside if within[piece.element] else outside)[piece.tag] += piece.words if not piece.tag else 1
        if not inside:
            return start
        odds = _log_odds(inside, outside)
        word = min(max(odds.pop("", 1.0), 0.1), 1.0)
        return cls(word, {t: min(max(o, -1.0), -0.1) for t, o in odds.items()}, names=_log_odds(holds, apart))

    def furniture(self, elements: list[Element]) -> list[bool]:
        """For each element, whether it is a menu, advert or the like, or stands in one.

        An element with most words of the page and its article, or without
        articles its top heading, is a frame around the page whatever its name.
        So is a form with most words.
        """
        marked = [e.tag in _NEVER or any(self.names.get(n, 0.0) < _MARKED for n in e.names) for e in elements]
        centre = next((e for e, m in zip(elements, marked) if e.tag in _ARTICLE and not m), None)
        headings = [e for e in elements if e.tag == "h1"] if centre is None else [centre]
        total, never = elements[0].words_upto, []
        for element, mark in zip(elements, marked):
            if element.parent >= 0 and never[element.parent]:
                never.append(True)
                continue
            if element.tag == "header" and not mark:
                mark = not _within_article(element, elements)
            if mark and 2 * (element.words_upto - element.words_before) > total:
                mark = element.tag not in ("form", *_ARTICLE) and not any(element.holds(h) for h in headings)
            never.append(mark)
        return never

    def region(self, found: list[Piece], never: list[bool]) -> tuple[int, int]:
        """First and last + 1 of the pieces with the greatest sum; of equal sums the first.

        What is left out anyway costs little, so it does not part a text in two.
        """
        best = total = 0.0
        start, at = 0, (0, 0)
        for i, piece in enumerate(found):
            if never[piece.element]:
                total -= 0.1
            elif piece.tag:
                total += self.tags.get(piece.tag, self.other)
            else:
                total += self.word * piece.words
            if total <= 0:
                total, start = 0.0, i + 1
            elif total > best:
                best, at = total, (start, i + 1)
        return at

    def main_text(self, page: str | None) -> str:
        """The blocks of the main text, one a line; empty if there is none.

        An article that the region reaches into is taken to its ends.
        """
        found, elements = read_page(page or "")
        never = self.furniture(elements)
        first, last = self.region(found, never)
        reached = [a for a in _articles(elements, never) if a.first < last and first < a.last]
        first, last = min([first, *(a.first for a in reached)]), max([last, *(a.last for a in reached)])
        blocks, block = [], []
        for piece in found[first:last]:
            if not piece.tag:
                if not never[piece.element]:
                    block.append(piece.text)
            elif piece.tag == "br":
                block.append(" ")
            elif piece.tag not in _INLINE:
                blocks.append("".join(block))
                block = []
        blocks.append("".join(block))
        return "\n".join(text for b in blocks if (text := " ".join(b.split())))


def _within_article(element: Element, elements: list[Element]) -> bool:
    while element.parent >= 0:
        element = elements[element.parent]
        if element.tag in _ARTICLE:
            return True
    return False


def _articles(elements: list[Element], never: list[bool]) -> list[Element]:
    """The article elements of a page that are no furniture, or its main element if it has none."""
    for tag in ("article", "main"):
        if found := [e for e, n in zip(elements, never) if e.tag == tag and not n]:
            return found
    return []


def learn_weights(pages: DataFrame, sample: int = SAMPLE) -> PageWeights:
    """Weights from up to ``sample`` pages with an article or main element, those with the least hashes."""
    labelled = F.col("html").rlike("(?i)<(article|main)[ >]") & (F.char_length("html") <= LONGEST)
    hashed = pages.select("html", F.when(labelled, F.xxhash64("html")).alias("hash"))
    # Only hashes are sorted; the pages themselves are fetched once it is known which.
    chosen = [r.hash for r in hashed.select("hash").where("hash is not null").distinct().orderBy("hash").limit(sample).collect()]
    if not chosen:
        return PageWeights()
    rows = hashed.where(F.col("hash") <= chosen[-1]).select("html").distinct().collect()
    return PageWeights.learn(row.html for row in sorted(rows))


def main_texts(pages: DataFrame, weights: PageWeights) -> DataFrame:
    """All columns of ``pages`` in ``page`` and the main text of ``html``; it is empty for NULL."""

    def extract(found: pa.Array) -> pa.Array:
        return pa.array((weights.main_text(x.as_py()) for x in found), pa.string())

    return pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), F.arrow_udf(extract, "string")(pages["html"]).alias("text"))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return main_texts(pages, learn_weights(pages)).select(
        "page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
