"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import log1p

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_pages

# Elements that never hold running text of the article.
SKIPPED = {
    "head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "button",
    "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu",
}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a line of text and start no block of their own.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
ARTICLE = {"article", "main"}
# Words in a class, id or role that speak against an element: parts of a page around its article, and
# texts of others that often stand inside it.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:promo\w*|banner|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|menu|nav\w*|breadcrumbs?|sidebar|footer"
    r"|masthead|site-header|page-header|related|recommended|share|sharing|social|widget|toolbar|pagination|pager|login|signup|search)(?=$|[\s_-])",
    re.IGNORECASE,
)
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|comments?|commentlist|disqus|respond|repl(?:y|ies)|reactions?|discussion|feedback|teasers?)(?=$|[\s_-])",
    re.IGNORECASE,
)
# What a word leaves of the worth of the text below it.
AROUND_FACTOR, FOREIGN_FACTOR = 0.5, 0.1
# Start tags that end an open paragraph, list item or cell before them.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
WHITE = re.compile(r"\s+")
ARTICLE_WEIGHT = 8.0
# Elements that can hold a whole article, and the share of the page's worth that the one chosen holds.
CONTAINERS = {"article", "main", "section", "div", "form", "td", "center"}
CONTAINER_SHARE = 0.9
# Elements of running text. Only a whole word speaks against one, not a part of it as in "share-price".
TEXT_ELEMENTS = {"p", "li", "dt", "dd", "td", "th", "tr", "blockquote", "pre", "figure", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Below this share of the best score, text is short, linked or without punctuation.
POOR = 0.75


@dataclass
class Element:
    tag: str
    parent: int
    path: int  # number of its tag path with classes
    tags: int  # number of its tag path alone
    factor: float  # what its own words leave
    in_article: bool


@dataclass
class Block:
    element: int
    heading: bool
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _factor(tag: str, names: list[str]) -> float:
    if tag in ARTICLE or tag in ("html", "body"):
        return 1.0
    for words, factor in ((FOREIGN, FOREIGN_FACTOR), (AROUND, AROUND_FACTOR)):
        if any(words.fullmatch(name) if tag in TEXT_ELEMENTS else words.search(name) for name in names):
            return factor
    return FOREIGN_FACTOR if tag == "form" else 1.0


class PageBlocks(HTMLParser):
    """Cuts a page into blocks of text and numbers the elements above them, parents first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0, 0, 1.0, False)]
        self.open: list[tuple[str, int]] = []  # tag and element; an inline tag shares the element around it
        self.opened: Counter[str] = Counter()
        self.paths: dict[tuple, int] = {}
        self.skipped = self.links = self.headings = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "hr") and not self.fresh:
                self.blocks[-1].text.append(" ")
            self.fresh |= tag == "hr"
            return
        if tag not in INLINE:
            self.fresh = True
            self._end_unclosed(tag)
        at = self.open[-1][1] if self.open else 0
        if tag not in INLINE:
            given = {name: value for name, value in attrs if name in ("class", "id", "role") and value}
            around = self.elements[at]
            path = self._numbered(around.path, tag, re.sub(r"\d+", "", given.get("class", "")))
            names = [name for value in given.values() for name in value.split()]
            in_article = around.in_article or tag in ARTICLE
            self.elements.append(Element(tag, at, path, self._numbered(around.tags, tag), _factor(tag, names), in_article))
            at = len(self.elements) - 1
        self.open.append((tag, at))
        self._count(tag, 1)

    def _numbered(self, *path) -> int:
        return self.paths.setdefault(path, len(self.paths) + 1)

    def _count(self, tag, step):
        self.opened[tag] += step
        self.skipped += step * (tag in SKIPPED)
        self.links += step * (tag == "a")
        self.headings += step * (tag in HEADINGS)

    def _end_unclosed(self, tag):
        """A block element ends the paragraph before it, and a list item or cell the one before."""
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == "p" or (name == tag and tag in ENDS_ITSELF):
                self._close(k)
                return
            if name not in INLINE:
                return

    def _close(self, at):
        for tag, _ in self.open[at:]:
            self._count(tag, -1)
        del self.open[at:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.fresh = True
        if self.opened[tag] > 0:
            self._close(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag))

    def handle_data(self, data):
        if self.skipped:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append(Block(self.open[-1][1] if self.open else 0, self.headings > 0))
            self.fresh = False
        self.blocks[-1].text.append(data)
        self.blocks[-1].linked += len(data) if self.links else 0


def _path_scores(found: list[tuple[Block, str]], elements: list[Element]) -> list[float]:
    """Score of each block's tag path.

    A path gets its text length and punctuation per block, less what is linked. The ratios are fused
    and smoothed over the blocks that follow each other. A heading is scored like the block after it.
    """
    sums: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for block, text in found:
        for k, amount in enumerate((1, len(text), len(PUNCTUATION.findall(text)), min(block.linked, len(text)))):
            sums[elements[block.element].path][k] += amount
    ratio = {path: log1p(length / n) * (1 + log1p(marks / n)) * (1 - linked / length) for path, (n, length, marks, linked) in sums.items()}
    scores = [ratio[elements[block.element].path] for block, _ in found]
    for k in range(len(found) - 2, -1, -1):
        if found[k][0].heading:
            scores[k] = max(scores[k], scores[k + 1])
    padded = [scores[0], *scores, scores[-1]]
    by_path: dict[int, list[float]] = defaultdict(list)
    for (block, _), before, own, after in zip(found, padded, scores, padded[2:]):
        by_path[elements[block.element].path].append(min((before + 2 * own + after) / 4, 2 * own))
    return [sum(values) / len(values) for values in (by_path[elements[block.element].path] for block, _ in found)]


def _container(worth: list[float], elements: list[Element]) -> int:
    """The element that holds the article, from the worth of the text directly in each element.

    That is the outermost article or main element with more than half of the page's worth, or else the
    innermost element with nearly all of it.
    """
    held = list(worth)
    for k in range(len(elements) - 1, 0, -1):
        held[elements[k].parent] += held[k]
    articles = (k for k, e in enumerate(elements) if e.tag == "article" and 2 * held[k] > held[0])
    return next(articles, max(k for k, e in enumerate(elements) if k == 0 or (e.tag in CONTAINERS and held[k] >= CONTAINER_SHARE * held[0])))


def page_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line.

    Each block is worth its length times the score of its tag path, less where words in the names of
    the elements above speak against it. The element with most of that worth holds the article. All
    in it is kept, links and table cells included, except for elements with such words that also differ
    from the article in structure: no word alone removes text. White space inside a block becomes one
    space. A null or empty page, or one without text, gives an empty text.
    """
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    elements = parser.elements
    found = [(b, WHITE.sub(" ", "".join(b.text)).strip()) for b in parser.blocks]
    found = [(block, text) for block, text in found if text]
    if not found:
        return ""
    scores = _path_scores(found, elements)
    best = max(scores)
    factors = [1.0] * len(elements)
    for k, element in enumerate(elements[1:], 1):
        factors[k] = factors[element.parent] * element.factor
    worth = [0.0] * len(elements)
    for (block, text), score in zip(found, scores):
        worth[block.element] += len(text) * score * factors[block.element] * (ARTICLE_WEIGHT if elements[block.element].in_article else 1)
    container = _container(worth, elements)

    # For each element inside the container, the outermost one around it that words speak against (0: none).
    inside, doubted = [k == container for k in range(len(elements))], [0] * len(elements)
    for k, element in enumerate(elements[1:], 1):
        if inside[element.parent]:
            inside[k] = True
            doubted[k] = doubted[element.parent] or (k if element.factor < 1 or element.tag == "article" else 0)
    own = [(block, text, score) for (block, text), score in zip(found, scores) if inside[block.element]]
    usual = {elements[block.element].tags for block, _, _ in own if not doubted[block.element]}
    parts: dict[int, list[tuple[Block, str, float]]] = defaultdict(list)
    for part in own:
        parts[doubted[part[0].element]].append(part)

    def belongs(element: int, texts: list[tuple[Block, str, float]]) -> bool:
        """Whether a doubted element is a part of the article: a section like others, or good text under a weak doubt."""
        if not element or not usual:
            return True
        like_others = texts[0][0].heading and all(elements[block.element].tags in usual for block, _, _ in texts)
        good = sum(len(text) * score for _, text, score in texts) >= POOR * best * sum(len(text) for _, text, _ in texts)
        return like_others or (elements[element].factor == AROUND_FACTOR and good)

    kept = {element for element, texts in parts.items() if belongs(element, texts)}
    return "\n".join(text for block, text, _ in own if doubted[block.element] in kept)


def main_text(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(page) for page in pages], dtype=object)

    return extract(html)


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_pages(spark, root)
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
