"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A classifier gives each block its odds of
being content; they are the capacities of its edges to the two terminals. Blocks
that follow each other, and more so blocks that share a container, are joined by
smoothness edges. The minimum cut is the labelling with the least total cost:
blocks that are hard to tell alone go with their surroundings.

The classifier learns how content and boilerplate look, by length, links and
punctuation, from pages whose markup tells them apart. Where a page has such
markup, that counts as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
UNSEEN_TAGS = frozenset("head title script style noscript template iframe object svg math canvas select textarea button audio video datalist".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Words in a class, id or role that mark what surrounds an article.
NAMES = (
    "(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|header|login|masthead|menu|modal|nav[a-z]*|"
    "newsletter|notices?|pagination|popup|promo[a-z]*|related|replies|reply|respond|search|share|sharing|sidebar|signup|social|sponsor[a-z]*|subscribe|"
    "toolbar|widget)")
PART_NAME = re.compile(rf"(?<![a-z]){NAMES}(?![a-z])")
# The element is such a thing itself, as in "ad-slot"; "has-sidebar" and "entry-header" only mention one.
WHOLE_NAME = re.compile(
    rf"(?:site[-_]+)?{NAMES}(?:[-_]+(?:{NAMES}|area|bar|block|body|box|buttons?|container|form|icons?|items?|links?|list|posts?|section|slot|unit|wrap|"
    r"wrapper|\d+))*")


@dataclass
class Element:
    tag: str
    parent: int  # its place in the list of elements
    by_tag: bool = False  # inside an element whose tag marks boilerplate
    whole_name: bool = False  # named as boilerplate itself
    part_name: bool = False  # its name mentions boilerplate
    in_named: bool = False  # inside an element named as boilerplate
    article: bool = False  # inside <article> or <main>, with no name of boilerplate in between
    around_article: bool = False
    held: int = 0  # characters of text outside links and boilerplate tags
    mark: float = 0.0  # what tags and names add to the cost of calling its text content


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    element: int
    container: int  # number of the element that holds the block
    article: bool
    mark: float = 0.0


class _Blocks(HTMLParser):
    """Collects text blocks; copes with unclosed and misnested elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", 0)]
        self._open: list[int] = []
        self._linked = self._links = 0
        self._unseen: list[str] = []
        self._parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            element = self._open[-1] if self._open else 0
            container = self._open[-2] if len(self._open) > 1 else 0
            self.blocks.append(Block(text, self._linked, element, container, self.elements[element].article))
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in UNSEEN_TAGS:
            self._unseen.append(tag)
        elif tag == "body":
            self._unseen.clear()
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._links += 1
        elif tag in BLOCK_TAGS:
            self.flush()
            if tag == "p" and self._open and self.elements[self._open[-1]].tag == "p":
                self._open.pop()
            if tag not in VOID_TAGS:
                self._open.append(len(self.elements))
                self.elements.append(self._element(tag, attrs, self._open[-2] if len(self._open) > 1 else 0))

    def _element(self, tag: str, attrs: list[tuple[str, str | None]], parent: int) -> Element:
        if tag == "main":  # never part of boilerplate: what is around it wraps the whole page
            return Element(tag, parent, article=True)
        outer = self.elements[parent]
        names = [n for key, value in attrs if value and key in ("class", "id", "role") for n in value.lower().split()]
        if tag in ("body", "html"):
            names = []
        elif outer.article:  # the header of an article holds its headline
            names = [n for n in names if not n.startswith("header")]
        whole = tag == "form" or any(WHOLE_NAME.fullmatch(n) for n in names)
        in_named = outer.in_named or whole
        return Element(
            tag, parent, outer.by_tag or tag in BOILERPLATE_TAGS and not (tag == "header" and outer.article), whole,
            any(PART_NAME.search(n) for n in names) and not outer.article, in_named, (outer.article or tag == "article") and not in_named)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID_TAGS or tag not in UNSEEN_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self._unseen:
            del self._unseen[self._unseen.index(tag):]
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag in BLOCK_TAGS:
            self.flush()
            for i in range(len(self._open) - 1, -1, -1):
                if self.elements[self._open[i]].tag == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data):
        if not self._unseen:
            self._parts.append(data)
            if self._links:
                self._linked += len(data)


def read_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    _mark(parser.elements, parser.blocks)
    return parser.blocks


def _mark(elements: list[Element], blocks: list[Block]) -> None:
    """Set what tags and names add to the cost of content.

    A name counts for less the more of the page's text its element holds, as
    boilerplate is a part of a page and what holds nearly everything is a wrapper.
    A name that only mentions boilerplate counts for nothing around or inside an
    article.
    """
    for block in blocks:
        if not elements[block.element].by_tag:
            elements[block.element].held += len(block.text) - min(block.linked, len(block.text))
    for element in reversed(elements[1:]):
        outer = elements[element.parent]
        outer.held += element.held
        outer.around_article |= element.around_article or element.tag in ARTICLE_TAGS
    for element in elements[1:]:
        rest = 1 - element.held / max(elements[0].held, 1)
        if element.by_tag:
            element.mark = 40.0
        elif element.tag != "main":
            own = min(2.0 + 100.0 * rest, 40.0) if element.whole_name else 0.0
            if element.part_name and not element.around_article and element.tag != "article":
                own = max(own, 20.0 * rest)
            element.mark = max(elements[element.parent].mark, own)
    for block in blocks:
        block.mark = elements[block.element].mark


# Blocks of one look, (length, links, sentence), counted as boilerplate and as content.
Looks = dict[tuple[int, int, int], tuple[int, int]]
PRIOR_BLOCKS = 20  # how many counted blocks the first guess is worth
MOST_ODDS = 6.0


def look(block: Block) -> tuple[int, int, int]:
    """Doublings of length, quarters inside links, and whether the block ends like a sentence."""
    linked = min(block.linked / len(block.text), 1.0)
    return min(len(block.text).bit_length(), 12), int(4 * linked), int(block.text[-1] in ".!?。！？…”\"»")


def told_by_markup(block: Block) -> bool | None:
    """Whether tags and names show the block to be content; None if they don't tell."""
    if block.mark >= 20:
        return False
    return True if block.article and not block.mark else None


def log_odds(block: Block, looks: Looks) -> float:
    """Log odds that a block is content, by its look alone.

    The first guess, that long blocks are content and linked ones are not,
    gives way to what was counted.
    """
    guess = 1.0 + min(len(block.text) / 50, 4.0) - 6.0 * min(block.linked / len(block.text), 1.0)
    share = 1 / (1 + math.exp(-guess))
    boilerplate, content = looks.get(look(block), (0, 0))
    odds = math.log((content + PRIOR_BLOCKS * share) / (boilerplate + PRIOR_BLOCKS * (1 - share)))
    return max(-MOST_ODDS, min(odds, MOST_ODDS))


def costs(block: Block, looks: Looks) -> tuple[float, float]:
    """Cost of calling the block boilerplate, and of calling it content."""
    odds = max(log_odds(block, looks), 1.0) if block.article else log_odds(block, looks)
    return max(odds, 0.0) + 12.0 * block.article, max(-odds, 0.0) + block.mark


def content_side(to_content: list[float], to_boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks a minimum cut leaves with the content terminal, by shortest augmenting paths.

    What can flow straight through a block does so first. The rest is pushed
    from blocks with content capacity left to blocks with boilerplate capacity left.
    """
    through = [min(pair) for pair in zip(to_content, to_boilerplate, strict=True)]
    source = [c - t for c, t in zip(to_content, through, strict=True)]
    sink = [b - t for b, t in zip(to_boilerplate, through, strict=True)]
    room: list[dict[int, float]] = [{} for _ in source]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity

    settled = [False] * len(source)  # blocks from which no more can flow anywhere: the content side

    def search(start: int) -> tuple[dict[int, int], int]:
        came, queue = {start: -1}, deque([start])
        while queue:
            node = queue.popleft()
            if sink[node] > 1e-9:
                return came, node
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in came and not settled[other]:
                    came[other] = node
                    queue.append(other)
        return came, -1

    for start in range(len(source)):
        while source[start] > 1e-9 and not settled[start]:
            came, end = search(start)
            if end < 0:  # no later path can lead out of what was reached either
                for node in came:
                    settled[node] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(source[start], sink[end], *(room[a][b] for b, a in zip(path, path[1:], strict=False)))
            source[start] -= flow
            sink[end] -= flow
            for b, a in zip(path, path[1:], strict=False):
                room[a][b] -= flow
                room[b][a] += flow
    return settled


def main_text(html: str | None, looks: Looks | None = None, adjacent: float = 0.5, same_container: float = 1.5) -> str:
    """The page's content blocks in order, separated by empty lines; white space in a block is one space."""
    blocks = read_blocks(html or "")
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, adjacent))
        if block.container in last_in:
            edges.append((last_in[block.container], i, same_container))
        last_in[block.container] = i
    priced = [costs(b, looks or {}) for b in blocks]
    kept = content_side([c for c, _ in priced], [b for _, b in priced], edges)
    return "\n\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def learn_looks(pages: DataFrame, html_col: str = "html", sample_pages: int = 2000) -> Looks:
    """Count how blocks look that markup shows to be content or boilerplate, on about ``sample_pages`` random pages.

    Only the counts reach Spark's driver, at most one row for each look and kind.
    Pages without such markup, or without HTML, add nothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((*look(b), told) for html in batch["html"] for b in read_blocks(html or "") if (told := told_by_markup(b)) is not None)
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["length", "links", "sentence", "content", "n"])

    share = min(1.0, sample_pages / max(pages.count(), 1))
    counted = (
        pages.select(F.col(html_col).alias("html")).sample(share, seed=0)
        .mapInPandas(count, "length int, links int, sentence int, content boolean, n long")
        .groupBy("length", "links", "sentence").pivot("content", [False, True]).agg(F.sum("n")).na.fill(0)
    )
    return {tuple(r[:3]): tuple(r[3:]) for r in counted.collect()}


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", looks: Looks | None = None) -> DataFrame:
    """Add the main text of every page, from its whole HTML; empty if there is none or the HTML is null.

    ``looks`` comes from ``learn_looks``; without it blocks are judged by the
    first guess. A column named ``text_col`` in ``pages`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(pages_html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, looks) for h in pages_html], dtype=object)

    return pages.withColumn(text_col, extract(F.col(html_col)))
