"""Main text of web pages by scoring the element tree.

Paragraphs earn points for length and commas and pass them to their ancestors,
half as many with each further level.  A container's points are discounted by the
share of its text that lies in links, and more so if it is marked as a menu, header,
footer, sidebar, notice, advert, form or comments, by its element or by the words in
its class, id or role.  The scores decide:

* The best container is kept, or the article element around it, without the marked
  parts in it.  A name never removes the best container or what is around it; if it is
  marked itself, it needs a full sentence.  Elements for menus, footers and the like
  never hold the main text.
* Beside a container that is no article element, unmarked parts are kept too, however
  short, unless they consist mostly of links.  Further out, they need a full sentence.
* Beside an article element only other articles are kept, and the title if it has none.

Pages are taken whole and may be malformed: unclosed elements end with their parent,
stray end tags are skipped, unclosed tags and comments reach to the end of the page.
The time grows in proportion to the page.  Null, empty or text-free pages give an
empty text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidemark.llm.words import Texts, add_column

# A comment, a declaration or a tag; quotes count in the values of attributes only.
TAG = re.compile(r"""<!--(?:.*?-->|.*)|<(?:[!?]|/(?![a-z]))[^>]*+>?"""
                 r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+)>?""", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+("[^"]*+|'[^']*+|[^\s"'>]++)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that interrupt a block of text; all others are part of it.
BLOCKS = set("""address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split())
# Elements whose text counts in full for the container around them.
PARAGRAPHS = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# Elements whose content is not markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
# Elements whose content is never read as text.
SILENT = set("audio button canvas datalist math noscript object select svg template video".split())
# What an opening tag closes implicitly, up to the nearest of the elements that hold it.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ARTICLES = {"article", "main"}

# Elements, and words in a class, id or role, that mark parts outside the main text.
ASIDES = set("aside dialog footer menu nav search".split())
ASIDE_WORDS = set("""ad adbox ads adsense adslot adunit advert advertisement advertising adverts alert banner
    breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus feedback
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination
    paywall popup privacy promo promotion related replies respond review reviews share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget widgets""".split())
# Words that turn such a name into a statement about the layout, as in ``no-sidebar`` or ``comments-open``.
LAYOUT_WORDS = set("closed disabled enabled free has hide no off on open show with without".split())
# Headers are outside the main text unless they belong to an article.
HEADERS = {"header", "topbar"}
ARTICLE_WORDS = set("article content entry page post story".split())

POINTS_PER_CHARS = 100
MOST_LENGTH_POINTS = 3
SENTENCE_POINTS = 2
PASSED_ON = 0.5
MARKED_WEIGHT = 0.05
ARTICLE_WEIGHT = 20
MENU_LINK_SHARE = 0.5


@dataclass(slots=True, eq=False)
class Block:
    """One line of text."""

    text: str
    link_share: float
    points: float = 0.0

    def __post_init__(self) -> None:
        length = min(len(self.text) / POINTS_PER_CHARS, MOST_LENGTH_POINTS)
        self.points = (1 + self.text.count(",") + length) * (1 - self.link_share)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level or silent element, with sums over the unmarked text in it."""

    tag: str
    parent: Element | None = None
    marked: bool = False
    silent: bool = False
    in_article: bool = False
    weight: float = 1.0
    blocks: list[int] = field(default_factory=list)
    own: float = 0.0
    passed: float = 0.0
    chars: int = 0
    link_chars: float = 0.0
    strongest: float = 0.0
    titled: bool = False

    def share(self) -> float:
        """The part of its points that counts."""
        return 0.0 if self.tag in ASIDES else MARKED_WEIGHT if self.marked else 1.0

    def link_share(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        return (self.own + self.passed) * (1 - self.link_share()) * self.weight


def is_marked(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is marked as lying outside the main text."""
    if tag in ASIDES or tag == "form" or (tag == "header" and not in_article and not ARTICLE_WORDS & name_words(attributes)):
        return True
    for name in names(attributes):
        words = {w.lower() for w in NAME_WORD.findall(name)}
        if words & ASIDE_WORDS and not words & LAYOUT_WORDS:
            return True
        if words & HEADERS and not in_article and not words & ARTICLE_WORDS:
            return True
    return False


def names(attributes: str) -> list[str]:
    return [name for value in NAMES.findall(attributes) for name in value.strip("\"'").split()]


def name_words(attributes: str) -> set[str]:
    return {w.lower() for name in names(attributes) for w in NAME_WORD.findall(name)}


class Page:
    """The element tree of a page, parents before children, and its blocks in order."""

    def __init__(self, page: str):
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._path = [self.elements[0]]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = 0
        at = 0
        while found := TAG.search(page, at):
            self._read(page[at:found.start()])
            at, (end, tag, attributes) = found.end(), found.groups()
            tag = (tag or "").lower()
            if tag in RAW and not end:
                stop = re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.I).search(page, at)
                at = stop.end() if stop else len(page)
            elif tag == "a":
                self._link_depth = 0 if end else len(self._path)
            elif tag in ("br", "hr"):
                self._read(" ")
                if tag == "hr":
                    self._end_block()
            elif end:
                if self._places[tag]:
                    self._close(self._places[tag][-1])
            elif tag in BLOCKS or tag in SILENT:
                self._open(tag, attributes)
        self._read(page[at:])
        self._end_block()

    def _read(self, raw: str) -> None:
        if raw and not self._path[-1].silent:
            text = html.unescape(raw)
            self._pieces.append(text)
            self._link_chars += len(text) if self._link_depth else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            holder = next(x for x in reversed(self._path) if not x.silent)
            holder.blocks.append(len(self.blocks))
            self.blocks.append(Block(text, min(self._link_chars / len(text), 1.0)))
        self._pieces.clear()
        self._link_chars = 0

    def _close(self, place: int) -> None:
        """End the element at this place of the path and all that are open in it."""
        if not self._path[place].silent:
            self._end_block()
        for x in self._path[place:]:
            self._places[x.tag].pop()
        del self._path[place:]
        if self._link_depth > place:
            self._link_depth = 0

    def _nearest(self, tags: set[str]) -> int:
        return max((self._places[t][-1] for t in tags if self._places[t]), default=0)

    def _open(self, tag: str, attributes: str) -> None:
        silent = tag in SILENT or self._path[-1].silent
        if not silent:
            self._end_block()
            if self._path[-1].tag == "p":
                self._close(len(self._path) - 1)
            if tag in CLOSES:
                closed, holders = CLOSES[tag]
                if self._nearest(closed) > self._nearest(holders):
                    self._close(self._nearest(closed))
        parent = self._path[-1]
        marked = not silent and is_marked(tag, attributes, parent.in_article)
        new = Element(tag, parent, marked, silent, parent.in_article or tag in ARTICLES)
        new.weight = parent.weight * new.share() * (ARTICLE_WEIGHT if new.in_article > parent.in_article else 1)
        self._places[tag].append(len(self._path))
        self._path.append(new)
        if not silent:
            self.elements.append(new)

    def best(self) -> Element:
        """The container with the highest score, or the outermost article element around it."""
        for x in reversed(self.elements):
            for block in (self.blocks[i] for i in x.blocks):
                x.own += block.points
                x.chars += len(block.text)
                x.link_chars += len(block.text) * block.link_share
                x.strongest = max(x.strongest, block.points)
            x.titled |= x.tag == "h1" and bool(x.blocks)
            up = x.parent
            if up:
                up.passed += x.share() * (x.own * (1 if x.tag in PARAGRAPHS else PASSED_ON) + x.passed * PASSED_ON)
            if up and not x.marked:
                up.chars += x.chars
                up.link_chars += x.link_chars
                up.strongest = max(up.strongest, x.strongest)
                up.titled |= x.titled
        best = x = max(self.elements, key=Element.score)
        while x:
            best = x if x.tag in ARTICLES else best
            x = x.parent
        return best

    def main_blocks(self) -> list[int]:
        """Blocks of the best container and of the parts beside it that belong to the text."""
        best = self.best()
        if best.weight < 1 and best.strongest < SENTENCE_POINTS:
            return []
        around, x = set(), best.parent
        while x:
            around.add(x)
            x = x.parent

        def belongs(part: Element | Block, beside: Element) -> bool:
            """Whether a part outside the best container, in an element around it, is kept."""
            titled = isinstance(part, Element) and part.titled
            if best.tag in ARTICLES:
                return (titled and not best.titled) or (isinstance(part, Element) and part.tag in ARTICLES)
            strongest = part.strongest if isinstance(part, Element) else part.points
            share = part.link_share() if isinstance(part, Element) else part.link_share
            return titled or (share <= MENU_LINK_SHARE and (beside is best.parent or strongest >= SENTENCE_POINTS))

        kept, lines = {best}, list(best.blocks)
        for x in self.elements:
            if x in around:
                lines += [i for i in x.blocks if belongs(self.blocks[i], x)]
            elif x is not best and not x.marked and (x.parent in kept or (x.parent in around and belongs(x, x.parent))):
                kept.add(x)
                lines += x.blocks
        return sorted(lines)


def main_text(page: str) -> str:
    """The main text of one page, a line for each block."""
    tree = Page(page)
    return "\n".join(tree.blocks[i].text for i in tree.main_blocks())


def with_main_text(pages: DataFrame, html_col: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each whole page; a column named ``into`` is replaced."""
    def extract(texts: Texts) -> pa.Array:
        data, bounds = texts.data.tobytes(), texts.bounds
        return pa.array([main_text(data[a:b].decode("utf-8", "replace")) for a, b in zip(bounds, bounds[1:])],
                        pa.string())

    return add_column(pages, html_col, StructField(into, StringType()), extract)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                        F.length("main_text").cast("long").alias("n_chars"))
