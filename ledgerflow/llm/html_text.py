"""Main text of web pages by a graphical model over the page's element tree.

Every block element is a variable with three states: the page's frame, the
article, or something else (menus, notices, adverts, comments).  What can be
seen of an element (its tag and its parent's, the names in its class, id and role, its own text,
how much of it is links) speaks for some of them; a potential between parent and
child says which state a kind of child takes under which parent.  The tree has
no cycles, so one pass of messages from the leaves up and one from the root down
(sum-product) give the exact marginals of every element.  An element's own text
is kept if it more likely belongs to the article than not.

All potentials are counted from labelled pages, by default those of
``labelled_pages``.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import prepare_workers, whole_text
from ledgerflow.llm.labelled_pages import ARTICLE_NAMES, LAYOUT_WORDS, OTHER_NAMES, TOPIC_NAMES, labelled_pages

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=\"'/]++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"']++))")
NAME = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold raw text: it goes on to their end tag, or to the end of the page.
RAW = frozenset("script style title textarea".split())
#: Elements whose content is not text of the page; without an end tag they hold nothing.
UNSEEN = frozenset("noscript template iframe svg annotation annotation-xml select canvas audio video".split())
#: Elements within a line of text, formulas included; their text belongs to the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark object picture q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var math mi mn mo ms mtext mrow mfrac msup msub "
                   "msubsup msqrt mroot munder mover munderover mtable mtr mtd mspace mstyle mpadded semantics".split())
#: Start tags that end an open element: paragraphs end at any block, items at the next item.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())

FRAME, ARTICLE, OTHER = STATES = range(3)
SIGN_POWERS = (1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05)

_PARTS = {part: kind for kind, names in OTHER_NAMES.items() for name in names for part in name.split("-")}
_PARTS |= {part: "article" for name in ARTICLE_NAMES for part in name.split("-")}
_NAMES = {name: kind for kind, names in OTHER_NAMES.items() for name in names} | dict.fromkeys(TOPIC_NAMES, "topic")


@lru_cache(maxsize=1 << 14)
def kind_of_name(name: str) -> str | None:
    """What a name in class, id or role says of an element.

    A name made of a known word and layout words alone says what the word says.
    With other words it may as well be the topic of a section, as in "related-work".
    """
    if name in _NAMES:
        return _NAMES[name]
    parts = NAME.findall(name)
    kinds = [_PARTS[p] for p in parts if p in _PARTS]
    others = [k for k in kinds if k != "article"]
    if others and any(p not in _PARTS and p not in LAYOUT_WORDS for p in parts):
        return "topic"
    return (others or kinds or [None])[0]


@dataclass
class Element:
    tag: str
    parent: int
    under: str = ""
    name: str = "none"
    label: int | None = None
    size: int = 0
    linked: int = 0


@dataclass
class Page:
    """Block elements in document order, and the runs of text that they hold."""

    elements: list[Element] = field(default_factory=lambda: [Element("page", -1)])
    runs: list[tuple[int, list[str]]] = field(default_factory=list)


def _named(attributes: str, element: Element) -> None:
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), next(filter(None, values), "").lower()
        if key in ("class", "id", "role"):
            kinds = [kind for kind in map(kind_of_name, value.split()) if kind]
            others = [k for k in kinds if k != "article"]
            if kinds and element.name in ("none", "article"):
                element.name = (others or kinds)[0]
        elif key == "data-label":
            element.label = ARTICLE if value == "1" else OTHER


def parse(source: str) -> Page:
    """Read markup as it comes: unclosed, unopened and cut-off tags are no error."""
    page = Page()
    elements, runs = page.elements, page.runs
    stack, links, at = [0], 0, 0
    unclosed: set[str] = set()

    def say(text: str) -> None:
        if not text:
            return
        if not runs or runs[-1][0] != stack[-1]:
            runs.append((stack[-1], []))
        runs[-1][1].append(text)
        size = len(text) - text.count(" ")
        elements[stack[-1]].size += size
        elements[stack[-1]].linked += size if links else 0

    while found := MARKUP.search(source, at):
        say(source[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            links = max(links + (-1 if closing else 1), 0) if tag == "a" else links
        elif tag in RAW or tag in UNSEEN:
            if not closing and not attributes.endswith("/") and tag not in unclosed:
                end = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(source, at)
                if end or tag in RAW:
                    at = end.end() if end else len(source)
                else:
                    unclosed.add(tag)
        elif tag in VOID:
            say(" " if tag in ("br", "hr") else "")
        elif closing:
            runs.append((stack[-1], []))
            opened = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), 0)
            if opened:
                del stack[opened:]
            links = 0
        else:
            runs.append((stack[-1], []))
            if elements[stack[-1]].tag == "p":
                stack.pop()
            for i in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[i]].tag
                if open_tag in SIBLINGS.get(tag, ()):
                    del stack[i:]
                    break
                if open_tag in LISTS:
                    break
            element = Element(tag, stack[-1], elements[stack[-1]].tag)
            if attributes:
                _named(attributes, element)
            elements.append(element)
            stack.append(len(elements) - 1)
            links = 0
    say(source[at:])
    return page


def _signs(element: Element) -> tuple[tuple[str, object], ...]:
    size = element.size
    return (("tag", element.tag), ("place", (element.under, element.tag)), ("name", element.name), ("size", 0 if not size else min(int(math.log2(size)) // 2, 4) + 1),
            ("links", 0 if not size else 1 + (3 * element.linked) // size))


Row = tuple[float, float, float]


@dataclass
class TreeModel:
    """Potentials of the three states: by an element's signs, and by parent and kind of child."""

    signs: dict[tuple[str, object], Row]
    moves: dict[tuple[str, str], tuple[Row, Row, Row]]
    usual: tuple[Row, Row, Row]

    def marginals(self, elements: list[Element]) -> list[float]:
        """Probability of every element to belong to the article.

        Parents stand before their children, so going backwards passes messages
        up and going forwards passes them down.
        """
        count = len(elements)
        below, raised, moves = [], [(1.0, 1.0, 1.0)] * count, [self.usual] * count
        for element in elements:
            f = a = o = 1.0
            for sign in _signs(element):
                if row := self.signs.get(sign):
                    f, a, o = f * row[0], a * row[1], o * row[2]
            below.append(_scaled(f, a, o))
        for i in range(count - 1, 0, -1):
            element, (f, a, o) = elements[i], below[i]
            moves[i] = rows = self.moves.get((element.tag, element.name), self.usual)
            raised[i] = up = _scaled(*(r[0] * f + r[1] * a + r[2] * o for r in rows))
            above = below[element.parent]
            below[element.parent] = _scaled(above[0] * up[0], above[1] * up[1], above[2] * up[2])
        belief = [_scaled(below[0][0], 0.05 * below[0][1], 0.0)] * count
        for i in range(1, count):
            above, up, own = belief[elements[i].parent], raised[i], below[i]
            f, a, o = above[0] / up[0], above[1] / up[1], above[2] / up[2]
            of_f, of_a, of_o = moves[i]
            belief[i] = _scaled(own[0] * (f * of_f[0] + a * of_a[0] + o * of_o[0]),
                                own[1] * (f * of_f[1] + a * of_a[1] + o * of_o[1]),
                                own[2] * (f * of_f[2] + a * of_a[2] + o * of_o[2]))
        return [row[ARTICLE] for row in belief]


def _scaled(f: float, a: float, o: float) -> Row:
    """Shares of the whole, none quite zero."""
    whole = f + a + o
    return f / whole + 1e-30, a / whole + 1e-30, o / whole + 1e-30


def train(pages: Iterable[str]) -> TreeModel:
    """Count potentials from pages whose elements carry ``data-label``.

    Label 1 marks the article, 0 something else; an element without a label has
    its parent's state, and the page itself is frame.  The signs of one element,
    and those of neighbours, repeat each other; the power that tempers them is
    the one under which the labels are likeliest.
    """
    totals, signs, moves = Counter(), Counter(), Counter()
    labelled = [parse(source).elements for source in pages]
    for elements in labelled:
        for element in elements:
            above = elements[element.parent].label if element.parent >= 0 else FRAME
            element.label = above if element.label is None else element.label
            totals[element.label] += 1
            signs.update((sign, element.label) for sign in _signs(element))
            if element.parent >= 0:
                moves[element.tag, element.name, above, element.label] += 1
                moves[None, None, above, element.label] += 1

    def shares(counts: list[float], prior: Row) -> Row:
        counts = [c + 2 * p for c, p in zip(counts, prior)]
        return tuple(c / sum(counts) for c in counts)

    even = (1 / 3, 1 / 3, 1 / 3)
    usual = tuple(shares([moves[None, None, a, own] for own in STATES], even) for a in STATES)
    kinds = {(tag, name) for tag, name, _, _ in moves if tag is not None}
    counted = {sign: tuple((signs[sign, own] + 0.5) / (totals[own] + 1) for own in STATES) for sign, _ in signs}
    moved = {kind: tuple(shares([moves[*kind, a, own] for own in STATES], usual[a]) for a in STATES) for kind in kinds}
    models = [TreeModel({sign: tuple(v**power for v in row) for sign, row in counted.items()}, moved, usual)
              for power in SIGN_POWERS]
    return max(models, key=lambda model: _fit(model, labelled))


def _fit(model: TreeModel, pages: list[list[Element]]) -> float:
    """Log probability of the labels of all elements with text."""
    return sum(math.log(max(p if e.label == ARTICLE else 1 - p, 1e-9))
               for elements in pages for e, p in zip(elements, model.marginals(elements)) if e.size)


def main_text(source: str, model: TreeModel) -> str:
    """Text of the article's blocks in page order, joined by single spaces."""
    page = parse(source)
    inside = [p > 0.5 for p in model.marginals(page.elements)]
    blocks = (html.unescape("".join(parts)).split() for element, parts in page.runs if parts and inside[element])
    return " ".join(" ".join(words) for words in blocks if words)


def extract_main_text(pages: DataFrame, source: Column, model: TreeModel | None = None) -> Column:
    """Main text of a column of pages; NULL and empty pages give the empty text."""
    prepare_workers(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([main_text(s, shared.value) for s in sources], dtype=object)

    return extract(source)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               model: TreeModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, repeated rows included."""
    return pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
        extract_main_text(pages, whole_text(html_col), model).alias("text"),
    ).withColumn("n_chars", F.length("text").cast("long"))
