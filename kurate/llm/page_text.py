"""Main text of web pages by scoring the element tree.

Every block of text passes points to the elements around it: one, one for each comma, and
up to three for length; the nearest container gets them in full, outer ones a
falling share. An element's points are discounted by the share of its text
that is links. The best container shows where the main text is. An article's blocks may
stand in several containers, so everything in the article or main element around it
is kept whole. Without one it is the element around all containers that score well, with headings
and paragraphs beside it, less lists and boxes that are mostly links.

Menus, adverts, comments and the like are left out by tag or name, but not where the
mark is on an element around the main text, such as a layout "has-sidebar" or a form.

A null page counts as an empty one, with an empty text; repeated rows give equal texts, and an
empty table an empty result. Unclosed and wrongly nested tags are repaired by closing what
stands inside. The time grows with a page's length, however deeply it is nested.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import regex
from pyspark.sql import DataFrame

from kurate.llm.columns import with_text_columns

#: Elements whose content is no text of the page.
NO_TEXT = frozenset("iframe input script select style svg template textarea title".split())
#: Elements around the text of many pages, otherwise without main text. A head may lack its end tag.
WRAPPERS = frozenset("form head".split())
#: Elements that do not hold main text unless an article or main stands in them.
ASIDES = frozenset("aside button dialog footer menu nav noscript object".split())
LEFT_OUT = NO_TEXT | WRAPPERS | ASIDES
#: Words in class, id or role that mark menus, notices, adverts and reader comments.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo promoted related respond share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: Words that add nothing to them in a class name, such as the box in ``share-box``.
NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box button buttons column container content footer global header icons inner item items left link links list"
    " main mobile outer page panel primary reader right secondary section site slot the thread top user wrap wrapper".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | LEFT_OUT
#: Blocks that pass their points to the element around them.
PARAGRAPHS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Those of the names that mark a section of its own even if it holds articles, such as reader comments.
SECTION_NAMES = frozenset("comment comments disqus promo promoted related respond sponsored".split())
NAME = regex.compile(r"[a-z]+")
#: Kinds of marks on elements: a wrapper's may only describe the layout around the main text.
WRAPPER, SECTION, ASIDE = EVERY = 1, 2, 3
ARTICLES = frozenset(("article", "main"))


class Element:
    """``points``, ``chars`` and ``link_chars`` are sums over all text inside."""

    __slots__ = (
        "tag", "parent", "index", "last", "block", "in_article", "no_text", "mark", "named", "weight", "n_blocks",
        "points", "own_points", "chars", "link_chars",
    )

    def __init__(self, tag: str, parent: Element | None, index: int, mark: int = 0, named: bool = False):
        self.tag, self.parent, self.index, self.last, self.mark, self.named = tag, parent, index, index, mark, named
        self.block = self if parent is None or tag in BLOCKS else parent.block
        self.in_article = tag in ARTICLES or parent is not None and parent.in_article
        self.no_text = tag in NO_TEXT or parent is not None and parent.no_text
        self.weight, self.n_blocks = 0.0, 0
        self.points, self.own_points, self.chars, self.link_chars = 0.0, 0.0, 0, 0

    def text_share(self) -> float:
        return 1 - self.link_chars / max(1, self.chars)

    def holds(self, other: Element) -> bool:
        return self.index <= other.index <= self.last


def container_of(element: Element) -> Element:
    return element.parent if element.tag in PARAGRAPHS and element.parent else element


def block_points(text: str) -> float:
    return 1 + text.count(",") + min(3.0, len(text) / 100)


def joined(pieces: list[tuple[Element, str, bool]]) -> tuple[str, int]:
    """A block's text and how many of its characters are links."""
    text = " ".join("".join(data for _, data, _ in pieces).split())
    return text, min(len(text), sum(len(data) for _, data, linked in pieces if linked))


def left_out_words(names: str) -> set[str]:
    """The listed words in class names that say nothing else: ``share-box``, but not ``share-price``."""
    found: set[str] = set()
    for name in names.lower().split():
        words = set(NAME.findall(name))
        if words <= LEFT_OUT_NAMES | NEUTRAL_NAMES:
            found |= words & LEFT_OUT_NAMES
    return found


def innermost_marks(elements: list[Element]) -> list[Element | None]:
    """For every element the innermost marked one around it, itself included."""
    marks: list[Element | None] = []
    for e in elements:
        marks.append(e if e.mark else marks[e.parent.index] if e.parent else None)
    return marks


def release_wrappers(elements: list[Element]) -> None:
    """Takes the marks off elements that stand around the main text: those around
    an article or main, and those with most of the page's ``weight``.

    Articles far smaller than the largest, such as teasers, do not count, nor do
    articles within a section of comments or the like while others are left."""
    inside = [e.weight for e in elements]
    for e in reversed(elements):
        if e.parent:
            inside[e.parent.index] += inside[e.index]

    def release(around: dict[int, tuple[int, ...]]) -> None:
        """Takes the given marks off the elements with these numbers and off all around them."""
        freed = [set(around.get(e.index, ())) for e in elements] if around else []
        for e in reversed(elements if around else []):
            if e.mark in freed[e.index]:
                e.mark = 0
            if e.parent and freed[e.index]:
                freed[e.parent.index] |= freed[e.index]

    articles = [e for e in elements if inside[e.index] and (e.tag == "main" or e.tag == "article" and not e.named)]
    if articles:
        largest = max(articles, key=lambda e: inside[e.index])
        least = 0.2 * inside[largest.index]
        release({e.index: EVERY if e.tag == "main" else (WRAPPER,) for e in articles if e.tag == "main" or inside[e.index] >= least})
        marks = innermost_marks(elements)
        if all(marks[e.index] for e in articles) and 2 * inside[largest.index] > inside[0]:
            release({largest.index: EVERY})

    # Weight and blocks by the innermost mark around them; those in sections and asides do not count.
    marks = innermost_marks(elements)
    counts: list[bool] = []  # whether only wrappers stand around an element
    for e in elements:
        counts.append(e.mark in (0, WRAPPER) and (e.parent is None or counts[e.parent.index]))
    held: dict[Element | None, list[float]] = {}
    for e in elements:
        if e.n_blocks and counts[e.index]:
            sums = held.setdefault(marks[e.index], [0.0, 0])
            sums[0] += e.weight
            sums[1] += e.n_blocks
    total = sum(weight for weight, _ in held.values())
    for e in reversed(elements):  # inner ones first
        if e.mark == WRAPPER and e in held:
            weight, n_blocks = held[e]
            # A single paragraph is a notice rather than the text, unless the page has no other.
            if 2 * weight > total and (n_blocks > 1 or None not in held):
                e.mark = 0
                sums = held.setdefault(marks[e.parent.index], [0.0, 0])
                sums[0] += weight
                sums[1] += n_blocks
    marks = innermost_marks(elements)
    if not any(e.n_blocks and marks[e.index] is None for e in elements):
        for e in elements:
            if e.mark == SECTION and marks[e.parent.index] is None:
                e.mark = 0


class PageTree(HTMLParser):
    """Blocks of a page in order, each with its element. Sums over elements are
    taken in one pass from the last element to the first, so deep pages take no longer."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.here = Element("", None, 0)
        self.elements = [self.here]
        self.open: Counter[str] = Counter()
        self.pending: list[tuple[Element, str, bool]] = []
        self.pieces: list[tuple[Element, list[tuple[Element, str, bool]]]] = []
        self.feed(page)
        self.close()
        self.end_block()
        if any(e.mark for e in self.elements):
            for element, pieces in self.pieces:
                text, link_chars = joined(pieces)
                if text:
                    element.weight += block_points(text) * (1 - link_chars / len(text))
                    element.n_blocks += 1
            release_wrappers(self.elements)
        marks = innermost_marks(self.elements)
        self.blocks: list[tuple[Element, str]] = []
        for element, pieces in self.pieces:
            text, link_chars = joined([p for p in pieces if marks[p[0].index] is None])
            if text:
                self.blocks.append((element, text))
                element.chars += len(text)
                element.link_chars += link_chars
                container_of(element).own_points += block_points(text)
        for e in reversed(self.elements):
            e.points += e.own_points
            if e.parent:
                e.parent.points += e.points / 2
                e.parent.chars += e.chars
                e.parent.link_chars += e.link_chars
                e.parent.last = max(e.parent.last, e.last)

    def end_block(self) -> None:
        if self.pending:
            self.pieces.append((self.here.block, self.pending))
            self.pending = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave("p")
        elif tag == "br":
            self.pending.append((self.here, " ", False))
        if tag in EMPTY:
            return
        mark = WRAPPER if tag in WRAPPERS else ASIDE if tag in ASIDES else 0
        if tag == "header" and not self.here.in_article:  # a page's header, not an article's
            mark = ASIDE
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        words = left_out_words(names) if names else set()
        if words and not mark and tag not in ("html", "body", "article", "main"):
            mark = WRAPPER if SECTION_NAMES.isdisjoint(words) else SECTION
        self.here = Element(tag, self.here, len(self.elements), mark, bool(words))
        self.elements.append(self.here)
        self.open[tag] += 1

    def leave(self, tag: str) -> None:
        """Closes the innermost open ``tag`` and all within; a paragraph only in its own container."""
        if not self.open[tag]:
            return
        element = self.here
        while element.tag != tag:
            if tag == "p" and element.tag in BLOCKS:
                return
            element = element.parent
        while self.here is not element.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.here.no_text:
            self.pending.append((self.here, data, self.open["a"] > 0))


def text_root(best: Element, elements: list[Element]) -> Element:
    """The element that holds the whole text of which ``best`` is the best part: the main element
    around it, or else the innermost around its article and all containers that score well."""
    chain = [best]
    while chain[-1].parent:
        chain.append(chain[-1].parent)
    named = [e for e in chain if e.tag in ARTICLES]
    if named and named[-1].tag == "main":
        return named[-1]
    inner = named[-1] if named else best
    scores = [e.own_points * e.text_share() for e in elements]
    least = max(2.0, 0.2 * max(scores))
    good = [e for e, score in zip(elements, scores) if score >= least and (e.in_article or not named)]
    first, last = min([inner, *good], key=lambda e: e.index), max([inner, *good], key=lambda e: e.index)
    return next(e for e in chain if e.holds(inner) and e.holds(first) and e.holds(last))


def main_text(page: str | None) -> str:
    """The page's main text: blocks in page order, one on each line, white space
    inside a block as single spaces."""
    tree = PageTree(page or "")
    if not tree.blocks:
        return ""
    scores = [(e.points * e.text_share(), e.index) for e in tree.elements]
    best = tree.elements[max(scores)[1]]
    in_articles = [score for score, e in zip(scores, tree.elements) if e.in_article]
    # Boxes beside an article may hold more text than it does.
    if in_articles and max(in_articles)[0] >= 0.3 * max(scores)[0]:
        best = tree.elements[max(in_articles)[1]]
    root = text_root(best, tree.elements)

    def kept(element: Element) -> bool:
        # All of an article is its text; elsewhere, lists and boxes of links are not.
        if best.holds(element) or best.in_article and element.in_article and root.holds(element):
            return True
        container = container_of(element)
        if element.tag not in HEADINGS and container.link_chars > 0.5 * container.chars:
            return False
        if best.in_article:  # beside articles only headings and opening words, no other boxes
            return container in (root, root.parent)
        if root.holds(element):
            return True
        beside = root.parent is not None and root.parent.holds(element)
        return beside and (element.tag in PARAGRAPHS or container.own_points * container.text_share() >= 2)

    return "\n".join(text for element, text in tree.blocks if kept(element))


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its code points."""

    def start():
        def compute(html: pd.Series) -> dict[str, list]:
            texts = [main_text(page) for page in html]
            return {"text": texts, "n_chars": [len(t) for t in texts]}

        return compute

    return with_text_columns(pages, [html_col], "text string, n_chars long", start)
