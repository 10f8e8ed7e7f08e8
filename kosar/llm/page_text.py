"""The main text of web pages, found by a tree-structured graphical model.

A page's blocks and the elements around them form a tree. Every node either
belongs to the article or not; what a node looks like speaks for one or the
other, and a child tends to agree with its parent. Two passes of messages,
from the leaves up and from the root down, give each node's exact marginal
probability. All potentials are counted in labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm import page_examples

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_UNSEEN = frozenset("head script style template noscript svg annotation iframe object select textarea button title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HEAD = frozenset("base link meta noscript script style template title".split())

# An element that begins inside one of these ends it.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
_NAME = re.compile("[a-z]+")


@dataclass
class Node:
    """An element, or the text of a block if ``text`` isn't None."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    main: str | None = None
    text: str | None = None
    linked: int = 0

    def features(self) -> list[str]:
        if self.text is None:
            return [f"<{self.tag}>", *(f".{name}" for name in self.names)]
        size, shares = len(self.text), self.linked / max(len(self.text), 1)
        length = sum(size >= edge for edge in (30, 120))
        return [f"length {length}", f"links {sum(shares > edge for edge in (0, 0.5))}"]


class PageTree(HTMLParser):
    """Reads a page into nodes, parents first; broken markup is closed the way browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "page")]
        self.open: list[tuple[str, int]] = [("page", 0)]  # elements with the number of their nearest node
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.unseen = self.links = self.linked = 0
        self.pieces: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """White space becomes one space; a block without text leaves no node."""
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.nodes.append(Node(self.open[-1][1], "text", text=text, linked=self.linked))
            self.pieces.clear()
            self.linked = 0

    def end(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        if any(tag in _BLOCKS for tag, _ in self.open[depth:]):
            self.end_block()
        for tag, _ in self.open[depth:]:
            self.depths[tag].pop()
            self.unseen -= tag in _UNSEEN
            self.links -= tag == "a"
        del self.open[depth:]

    def last(self, tags: Iterable[str], within: Iterable[str] = ()) -> int:
        """Where the innermost open element among ``tags`` stands; 0 if ``within`` or the page comes first."""
        found, edge = (max((self.depths[t][-1] for t in names if self.depths[t]), default=0) for names in (tags, within))
        return found if found >= edge else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD and (depth := self.last(("head",))):
            self.end(depth)
        if tag in _BLOCKS:
            if depth := self.last(("p",), ("table", "div", "section", "article", "li", "td")):
                self.end(depth)
            if depth := self.last(_ENDED_BY.get(tag, ()), ("ul", "ol", "dl", "table")):
                self.end(depth)
            self.end_block()
        elif tag in ("br", "td", "th"):
            self.pieces.append(" ")
        if tag in _VOID:
            return
        node = self.open[-1][1]
        if tag in _BLOCKS:
            given = dict(attrs)
            names = " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()
            self.nodes.append(Node(node, tag, tuple(sorted(set(_NAME.findall(names)))), given.get("data-main")))
            node = len(self.nodes) - 1
        self.depths[tag].append(len(self.open))
        self.open.append((tag, node))
        self.unseen += tag in _UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if depth := self.last((tag,)):
            self.end(depth)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.linked += len(data) if self.links else 0


@dataclass
class PageModel:
    """Log potentials for the two states of a node: 0 outside the article, 1 in it."""

    evidence: dict[str, float] = field(default_factory=dict)  # log odds of state 1 by feature
    agree: tuple[float, float] = (0.0, 0.0)  # probability of state 1 below a parent in state 0 and 1

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's log odds of being in the article, given the whole page."""
        stay_out, stay_in = 1 - self.agree[0], self.agree[1]

        def through(odds: float, up: bool) -> float:
            """A message of log odds across the edge between a node and its parent."""
            e = exp(min(max(odds, -50), 50))
            if up:  # what the child says about its parent
                return log((1 - stay_in + stay_in * e) / (stay_out + (1 - stay_out) * e))
            return log((1 - stay_out + stay_in * e) / (stay_out + (1 - stay_in) * e))

        belief = [sum(self.evidence.get(f, 0.0) for f in node.features()) for node in nodes]
        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children stand after their parents
            sent[i] = through(belief[i], up=True)
            belief[nodes[i].parent] += sent[i]
        for i in range(1, len(nodes)):
            belief[i] += through(belief[nodes[i].parent] - sent[i], up=False)
        return belief

    def main_text(self, html: str) -> str:
        """The blocks that more likely than not belong to the article, two line ends apart."""
        nodes = PageTree(html).nodes
        return "\n\n".join(n.text for n, odds in zip(nodes, self.marginals(nodes)) if n.text is not None and odds > 0)


def fit(pages: list[str]) -> PageModel:
    """Count features and agreements in pages whose elements say what is ``data-main``."""
    seen, states, pairs = (Counter(), Counter()), Counter(), Counter()
    for page in pages:
        nodes, state = PageTree(page).nodes, [0]
        for node in nodes[1:]:
            state.append(int(node.main) if node.main is not None else state[node.parent])
            states[state[-1]] += 1
            pairs[state[node.parent], state[-1]] += 1
            seen[state[-1]].update(node.features())
    evidence = {
        f: log((seen[1][f] + 0.05) / (states[1] + 1)) - log((seen[0][f] + 0.05) / (states[0] + 1)) for f in seen[0] | seen[1]
    }
    return PageModel(evidence, tuple((pairs[s, 1] + 1) / (pairs[s, 0] + pairs[s, 1] + 2) for s in (0, 1)))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model of the library's own labelled pages."""
    return fit(page_examples.pages())


def main_texts(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``: the article in its whole ``html``.

    Menus, headers, footers, adverts, forms, comments and the like are left
    out, character references decoded. Null and empty pages, and those
    without an article, have an empty text. Repeated rows are treated alike;
    other columns are ignored. An empty table gives an empty result.
    """
    ship_package(pages.sparkSession)
    model = model or default_model()

    def extract(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [model.main_text(html.as_py() or "") for html in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    whole = pages.select(F.struct("page_id", "url").alias("row"), F.col("html").cast("string"))
    return whole.mapInArrow(extract, f"row {whole.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the ``pages`` table, with its length in characters."""
    texts = main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
