"""Main text of web pages: flat blocks, classified by a decision tree over their own and their neighbours' features."""

import csv
import re
from html.parser import HTMLParser
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

#: Elements whose text readers don't see as part of the page.
HIDDEN = frozenset("script style template noscript title head svg math iframe object canvas audio video select datalist textarea button".split())
#: Elements that stand in a line of text and don't end a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp small source span
strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Element names, and words of class and id attributes, that mark what surrounds an article.
AROUND = frozenset("""
ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus dropdown
footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination pagefooter popup promo promoted related
replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget aside
""".split())
#: Marks of what holds short or linked text. Long text without links inside one is the article: pages also name their wrappers so.
BRIEF = frozenset("""
ad ads adverts dropdown form login menu modal nav navbar navigation pager pagination share sharing sidebar signup social toolbar widget
""".split())
#: Those that mark the article itself.
INSIDE = frozenset("article content entry main post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element is a wrapper of the page from this share of its words, or from the second if it holds the title or the main element.
WRAPPER_SHARE, TITLED_SHARE = 0.9, 0.1


class Block(NamedTuple):
    text: str
    words: int
    linked_words: int
    enclosing: frozenset


class Element:
    __slots__ = ("tag", "parent", "marks", "hidden", "words", "titled")

    def __init__(self, tag: str, parent: "Element | None", marks: frozenset = frozenset(), hidden: bool = False, titled: bool = False):
        self.tag, self.parent, self.marks, self.hidden, self.words, self.titled = tag, parent, marks, hidden, 0, titled

    def wraps_page(self, page_words: int) -> bool:
        """Whether its marks describe the page and not what it holds."""
        if self.tag in ("html", "body"):
            return True
        if self.titled and self.words >= TITLED_SHARE * page_words:
            return True
        return self.words >= WRAPPER_SHARE * page_words and self.marks & AROUND <= BRIEF


class BlockReader(HTMLParser):
    """Cuts a page into blocks of text, each with the marks of the elements around it, wrappers of the whole page aside."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, Element]] = []
        self.elements = [Element("", None)]
        self.open = self.elements[:]
        self.has_title = False
        self.parts: list[tuple[str, bool]] = []
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            if tag == "br":
                self.parts.append((" ", False))
            return
        self._end_block()
        if tag in VOID:
            return
        if tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd") and self.open[-1].tag == tag:
            self.open.pop()  # these end where the next one begins
        named = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        marks = frozenset(w for w in (tag, *re.findall(r"[a-z]+", named.lower())) if w in AROUND or w in INSIDE or w in HEADINGS or w == "header")
        titled = tag == "main" or (tag == "h1" and not self.has_title)
        self.has_title = self.has_title or tag == "h1"
        self.open.append(Element(tag, self.open[-1], marks, self.open[-1].hidden or tag in HIDDEN, titled))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self._end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                self.in_link = False
                break

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.parts.append((data, self.in_link))

    def _end_block(self):
        text = " ".join("".join(part for part, _ in self.parts).split())
        if text:
            linked = sum(len(part.split()) for part, is_link in self.parts if is_link)
            words = text.count(" ") + 1
            self.blocks.append((text, words, linked, self.open[-1]))
            self.open[-1].words += words
        self.parts = []

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._end_block()
        for element in reversed(self.elements[1:]):  # each comes after its parent
            element.parent.words += element.words
            element.parent.titled |= element.titled
        page_words = self.elements[0].words
        for element in self.elements[1:]:
            own = element.marks - AROUND - {"header"} if element.marks and element.wraps_page(page_words) else element.marks
            element.marks = element.parent.marks | own
        return [Block(text, words, linked, element.marks) for text, words, linked, element in self.blocks]


def block_features(blocks: list[Block]) -> np.ndarray:
    """For each block: words and link density of the one before, itself and the next, marks around it.

    The marks are how many there are of what surrounds articles, whether any
    of them may hold long text, and whether it is in an article or a heading.
    """
    size = np.array([[b.words, min(1.0, b.linked_words / max(1, b.words))] for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), size, np.zeros((1, 2))])
    marks = [(len(b.enclosing & AROUND) + ("header" in b.enclosing and not b.enclosing & INSIDE), bool(b.enclosing & AROUND - BRIEF),
              bool(b.enclosing & INSIDE), bool(b.enclosing & HEADINGS)) for b in blocks]
    return np.hstack([padded[:-2], size, padded[2:], np.array(marks, float).reshape(-1, 4)])


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 6):
    """A binary decision tree by Gini impurity: nested (feature, threshold, at most, above), or the share of positives."""
    if depth == 0 or len(set(y)) < 2:
        return float(y.mean())
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), low
    if best is None:
        return float(y.mean())
    _, feature, threshold, low = best
    return feature, threshold, fit_tree(x[low], y[low], depth - 1), fit_tree(x[~low], y[~low], depth - 1)


def apply_tree(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, threshold, low, high = tree
    return np.where(x[:, feature] <= threshold, apply_tree(low, x), apply_tree(high, x))


def labelled_blocks() -> list[tuple[list[Block], np.ndarray]]:
    """The training table by page: typical layouts, one row for each block in page order."""
    pages: dict[str, list] = {}
    with resources.files(__package__).joinpath("html_blocks.csv").open() as rows:
        for row in csv.DictReader(rows):
            block = Block("", int(row["words"]), int(row["linked_words"]), frozenset(row["enclosing"].split()))
            pages.setdefault(row["page"], []).append((block, int(row["main"])))
    return [([b for b, _ in page], np.array([m for _, m in page], float)) for page in pages.values()]


def trained_tree():
    pages = labelled_blocks()
    return fit_tree(np.vstack([block_features(blocks) for blocks, _ in pages]), np.concatenate([main for _, main in pages]))


def main_blocks(html: str, tree) -> list[str]:
    """The texts of a page's main blocks in page order."""
    blocks = BlockReader().read(html)
    if not blocks:
        return []
    return [b.text for b, share in zip(blocks, apply_tree(tree, block_features(blocks))) if share >= 0.5]


def extract_text(pages: DataFrame) -> DataFrame:
    """(page, text) for each row of pages: page is the row without its html, text its main blocks between blank lines.

    Character references are decoded and white space within a block is one
    space. A NULL or empty html, or one with no main block, has an empty text.
    """
    tree = trained_tree()

    def extract(html: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(main_blocks(h or "", tree)) for h in html], dtype=object)

    others = [F.col(c) for c in pages.columns if c != "html"]
    return pages.select(F.struct(*others).alias("page"), F.pandas_udf(extract, "string")("html").alias("text"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's article text."""
    found = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
