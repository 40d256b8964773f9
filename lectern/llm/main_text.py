"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks. A classifier says what each block costs as content and as boilerplate;
neighbouring blocks, and blocks that follow each other in one container, cost something if they are
labelled differently, less the further apart they are in the document tree. The labelling of least total
cost is a minimum cut of a graph, which a maximum flow finds.

The classifier learns from pages themselves: elements and class names that state a block's role are the
labels, and it predicts them from the block's form (length, links, punctuation, tag), so that it also
judges blocks without such a statement. Where a role is stated, it counts for much more than the form.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import ship, spread

ship(__name__)

TRAINING_PAGES = 2_000
STATED, ADJACENT, SAME_PARENT = 8.0, 1.5, 0.5

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as running text.
HIDDEN = frozenset("script style noscript template title svg math canvas iframe object audio video select option textarea button".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the second group ends where one of the first begins.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
BOILERPLATE_TAGS = frozenset(("nav", "footer", "aside", "menu", "dialog"))
#: Boilerplate unless the main text is inside.
OUTER_TAGS = frozenset(("form", "header"))
CONTENT_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header p".split())
#: Class names, ids and roles that state boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alerts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer disqus footer form header login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion "
    "recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that headings and paragraphs of an article can have.
ARTICLE_PARTS = frozenset("banner form header login search".split())
NAME = re.compile(r"[a-z]+")
#: Parts of class names that tell what an element holds, not what it is: ``has-sidebar``, ``content-sidebar-wrap``.
LAYOUT = re.compile(r"(?:^|[-_])(?:has|with|without|no)[-_].*|.*(?:layout[-_]|[-_]layout|content[-_]+sidebar).*")


class Element:
    """An element of the page that can hold blocks, with its place in the document tree."""

    __slots__ = ("above", "article", "depth", "role", "tag")

    def __init__(self, tag: str = "", role: int = 0, above: Element | None = None, article: Element | None = None):
        self.tag, self.role, self.above, self.depth = tag, role, above, above.depth + 1 if above else 0
        self.article = article  # the outermost article around it in a container that looks like boilerplate by name


class Block:
    """Text between two block boundaries, with the element that it is in."""

    __slots__ = ("inside", "linked", "parts", "role")

    def __init__(self, inside: Element):
        self.parts, self.linked, self.role, self.inside = [], 0, inside.role, inside

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Blocks(HTMLParser):
    """Splits a page into blocks. Copes with elements that are never closed or closed twice."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Element()
        self.open: list[Element] = []
        self.blocks: list[Block] = []
        self.now: Block | None = None
        self.hidden = ""  # the outermost open element that hides its text
        self.inside = self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden or tag in HIDDEN:
            self.hidden = self.hidden or tag
            self.inside += tag == self.hidden
            return
        if tag in BLOCKS:
            self.now = None
            if tag in CLOSES:
                while self.open and self.open[-1].tag in CLOSES[tag]:
                    self.open.pop()
            elif self.open and self.open[-1].tag == "p":
                self.open.pop()
            if tag not in EMPTY:
                self.open.append(self._element(tag, attrs))
            self.links = 0
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY or tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.inside -= tag == self.hidden
            self.hidden = self.hidden if self.inside else ""
            return
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.now = None
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.now is None:
            if data.isspace():
                return
            self.now = Block(self.open[-1] if self.open else self.page)
            self.blocks.append(self.now)
        self.now.parts.append(data)
        self.now.linked += self.links * len(data)

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        above = self.open[-1] if self.open else self.page
        role, doubtful = self._role(tag, attrs, above.role)
        element = Element(tag, role, above, above.article)
        if doubtful and not above.article:
            element.article = element
        return element

    def _role(self, tag: str, attrs: list[tuple[str, str | None]], above: int) -> tuple[int, bool]:
        """1 for stated content, -1 for stated boilerplate, 0 for neither; and whether its container makes that doubtful."""
        if tag in BOILERPLATE_TAGS:
            return -1, False
        if tag in ("html", "body"):
            return 0, False
        words = {word for k, v in attrs if k in ("class", "id", "role") for word in (v or "").lower().split()}
        names = {n for word in words if len(word) < 40 for n in NAME.findall(LAYOUT.sub("", word))}
        if tag in CONTENT_TAGS:  # such elements carry class names about the whole page
            outer = {o.tag for o in self.open if o.role == -1} if above == -1 else set()
            doubtful = tag == "article" and not outer <= OUTER_TAGS
            if outer & (BOILERPLATE_TAGS | CONTENT_TAGS) or not {"comment", "ad"}.isdisjoint(names if doubtful else words):
                return -1, False
            return 1, doubtful
        if above == 1:  # an article has a header of its own, and headings about anything
            names -= ARTICLE_PARTS if tag in HEADINGS else {"header"}
        if names & BOILERPLATE_NAMES and tag != "h1":
            return -1, False
        return -1 if tag in OUTER_TAGS and above != 1 else above, False


def blocks_of(html: str) -> list[tuple[Block, str]]:
    """The blocks of a page that hold text.

    An article in a container named like boilerplate is a teaser or a comment if the page states a longer
    main text elsewhere. Otherwise it is the main text, or left to its form if other text is longer.
    """
    parser = Blocks()
    parser.feed(html)
    parser.close()
    found = [(b, text) for b in parser.blocks if (text := b.text())]
    articles = [b.inside.article for b, _ in found]
    if any(articles):
        sizes = Counter()
        for (block, text), article in zip(found, articles):
            sizes[article, block.role] += len(text)
        for (block, _), article in zip(found, articles):
            if article and block.role == 1:
                size, stated, plain = sizes[article, 1], sizes[None, 1], sizes[None, 0]
                block.role = -1 if size <= stated else int(size > stated + plain)
    return found


def form_of(block: Block, text: str) -> list[float]:
    """What a block looks like, whatever its stated role."""
    words, tag = text.count(" ") + 1, block.inside.tag
    return [1.0, math.log(words), min(block.linked / len(text), 1.0), float(text[-1] in ".!?:;\"'…。！？"), float(tag == "p"), float(tag in ("li", "td", "dd")), float(tag[:1] == "h" and tag[1:].isdigit())]


def learn_costs(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", most: int = TRAINING_PAGES) -> list[float]:
    """Weights of a logistic classifier of blocks, from about ``most`` pages picked by a hash of their identifier.

    Without pages that state both content and boilerplate, form has no say.
    """
    share = most / max(pages.count(), 1)
    sample = pages.where((spread(id_col) < share) & F.col(html_col).isNotNull()).select(F.col(html_col).alias("html"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(b.role, *(round(x, 1) for x in form_of(b, t))) for html in batch.column("html") for b, t in blocks_of(html.as_py()) if b.role]
            yield pa.record_batch({"form": pa.array([list(map(float, r)) for r in rows], pa.list_(pa.float64()))})

    # Few forms differ once rounded, so that counts of them reach the driver.
    rows = sample.mapInArrow(examples, "form array<double>").groupBy("form").count().orderBy("form").collect()
    table = np.array([r["form"] for r in rows])
    if len({r["form"][0] for r in rows}) < 2:
        return [0.0] * len(form_of(Block(Element()), "x"))
    truth, forms, counts = table[:, 0] > 0, table[:, 1:], np.array([r["count"] for r in rows], float)
    counts[truth] /= counts[truth].sum()
    counts[~truth] /= counts[~truth].sum()
    weights = np.zeros(forms.shape[1])
    for _ in range(30):  # Newton's method, with a small penalty on large weights
        chance = 1 / (1 + np.exp(-forms @ weights))
        slope = forms.T @ (counts * (truth - chance)) - 0.01 * weights
        curve = (forms * (counts * chance * (1 - chance))[:, None]).T @ forms + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights.tolist()


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least cost: gaining ``gains[i]`` for label True at i, and paying for each edge that joins different labels.

    A maximum flow runs from the nodes with a gain to those with a loss along shortest paths that have
    room left; nodes still reached from a gain afterwards are True.
    """
    size = len(gains)
    source, sink = size, size + 1
    to, room, at = [], [], [[] for _ in range(size + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        at[a].append(len(to))
        at[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, gain in enumerate(gains):
        join(source, i, gain, 0.0) if gain > 0 else join(i, sink, -gain, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (size + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in at[node]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:size]]
        turn, path, node = [0] * (size + 2), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                node = to[path[first] ^ 1]
                del path[first:]
                continue
            while turn[node] < len(at[node]):
                e = at[node][turn[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                    break
                turn[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                turn[node] += 1


def _steps_apart(a: Element, b: Element) -> int:
    """Steps between two elements in the document tree."""
    steps = 0
    while a is not b:
        a, b = (a.above, b) if a.depth >= b.depth else (a, b.above)
        steps += 1
    return steps


def main_text(html: str, weights: list[float]) -> str:
    """The text of the blocks that the minimum cut labels as content, one a line."""
    blocks = blocks_of(html)
    gains = [STATED * b.role + sum(w * x for w, x in zip(weights, form_of(b, t))) for b, t in blocks]
    edges, last = [], {}
    for i, (block, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT / (1 + _steps_apart(blocks[i - 1][0].inside, block.inside))))
        parent = block.inside.above if block.inside.depth > 1 else None
        if parent in last and last[parent] < i - 1:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    return "\n".join(t for (_, t), keep in zip(blocks, minimum_cut(gains, edges)) if keep)


def extract_main_text(html: Column, weights: list[float]) -> Column:
    """The main text of each page as a column; empty for null, for pages without text and for boilerplate only."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())

    return extract(html)
