"""Extract a page's main text with a tree-structured graphical model of its DOM.

Every block element is a node that is content or not.  Its own features (tag, class and
id words, long or short text, share of link text) and the parent-child potentials
say how likely each labelling of the whole tree is.  Sum-product messages, first from
the leaves to the root and then back, give every node's exact marginal probability of
being content.

The weights are fitted by maximum likelihood on labelled pages; the gradient comes from
the same message passing.  All trees of a batch pass messages together, level by level.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.labelled_pages import LABEL, labelled_pages
from salesmart.llm.words import map_texts

#: Elements whose text is never shown.
_HIDDEN = frozenset(
    "head script style noscript template svg object iframe title annotation annotation-xml".split()
)
#: What may stand in a head; anything else ends it, as its end tag may be left out.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Elements that run inside a line of text, those of formulas included.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle mpadded msub msup "
    "msubsup munder mover munderover mtable mtr mtd".split()
)
#: A new block closes an open paragraph; items and cells close their like.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_LISTS = frozenset("ul ol dl table select article section div body".split())
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def _with_parts(name: str) -> list[str]:
    """A class word, and how it begins and ends, which words such as navbar and nav share."""
    return [name, f"{name[:3]}~", f"{name[:4]}~", f"{name[-4:]}~"]


@dataclass
class Page:
    """The block tree of a page: parallel lists per node, parents before children."""

    parents: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    #: (node, text) in page order; neighbours of one node belong to one block.
    texts: list[tuple[int, str]] = field(default_factory=list)
    links: list[int] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open: list[tuple[str, int]] = []
        self.hidden: list[str] = []
        self.in_link = 0
        self.run: list[str] = []
        self._add("html", [])

    def _add(self, tag: str, attributes: list) -> int:
        page = self.page
        page.parents.append(self.open[-1][1] if self.open else -1)
        names, label = [f"<{tag}>"], None
        for name, value in attributes:
            if name in ("class", "id", "role", "aria-label"):
                names += [x for name in _NAME.findall((value or "").lower()) for x in _with_parts(name)]
            elif name == LABEL:
                label = int(value == "1")
        page.features.append(sorted(set(names)))
        above = page.labels[page.parents[-1]] if page.parents[-1] >= 0 else 0
        page.labels.append(above if label is None else label)
        page.links.append(0)
        self.open.append((tag, len(page.parents) - 1))
        return len(page.parents) - 1

    def flush(self) -> None:
        """End the block that is being read."""
        if self.run:
            text = _SPACE.sub(" ", "".join(self.run)).strip()
            if text:
                self.page.texts.append((self.open[-1][1], text))
            self.run = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and self.hidden[-1] == "head" and tag not in _IN_HEAD and tag != "head":
            self.hidden.clear()
        if self.hidden:
            if tag == self.hidden[-1] and tag not in _VOID:
                self.hidden.append(tag)
            return
        if tag in _HIDDEN:
            self.hidden.append(tag)
        elif tag in _INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.run.append(" ")
        elif tag in ("html", "body") and any(t == tag for t, _ in self.open[1:]):
            return
        elif tag != "html":
            self.flush()
            if self.open[-1][0] == "p":
                self.open.pop()
            self._close_like(_CLOSES.get(tag, ()))
            self._add(tag, attrs)
            if tag in _VOID:
                self.open.pop()

    def _close_like(self, tags: Iterable[str]) -> None:
        for n in range(len(self.open) - 1, 0, -1):
            if self.open[n][0] in tags:
                del self.open[n:]
                return
            if self.open[n][0] in _LISTS:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.in_link = max(0, self.in_link - 1)
        elif tag not in _INLINE:
            for n in range(len(self.open) - 1, 0, -1):
                if self.open[n][0] == tag:
                    self.flush()
                    del self.open[n:]
                    self.in_link = 0
                    return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.in_link:
                self.page.links[self.open[-1][1]] += len(data.strip())


def read_page(html: str | None) -> Page:
    """The block tree of ``html``; broken markup gives the tree that can be read."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    page = reader.page
    lengths = [0] * len(page.parents)
    for node, text in page.texts:
        lengths[node] += len(text)
    for names, length, link in zip(page.features, lengths, page.links):
        if length:
            names.append("long text" if length >= 200 else "text")
            names.append(f"links {min(3, 4 * link // length)}")
    return page


@dataclass(frozen=True)
class PageModel:
    """Weights of node features, and of each (parent label, child label)."""

    names: dict[str, int]
    nodes: np.ndarray
    edges: np.ndarray

    def marginals(self, pages: list[Page]) -> list[np.ndarray]:
        """Each page's probability per node of being content."""
        forest = _Forest(pages, self.names)
        beliefs, _, _ = forest.infer(self.nodes, self.edges)
        return np.split(beliefs, forest.starts[1:])


class _Forest:
    """The trees of several pages in one array, with nodes sorted by depth."""

    def __init__(self, pages: list[Page], names: dict[str, int]):
        sizes = [len(p.parents) for p in pages]
        self.starts = np.cumsum([0, *sizes])[:-1]
        self.parents = np.concatenate(
            [np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + s)
             for p, s in zip(pages, self.starts)]
        ) if pages else np.zeros(0, int)
        self.size = len(self.parents)
        depth = np.zeros(self.size, int)
        for n, parent in enumerate(self.parents.tolist()):
            if parent >= 0:
                depth[n] = depth[parent] + 1
        self.levels = [np.flatnonzero(depth == d) for d in range(1, depth.max(initial=0) + 1)]
        found = [
            (n, names[name])
            for n, own in enumerate(f for p in pages for f in p.features)
            for name in own if name in names
        ]
        self.owner, self.feature = np.array(found, int).reshape(-1, 2).T

    def infer(self, nodes: np.ndarray, edges: np.ndarray):
        """Marginals of content, expected (parent, child) label counts, and the log partition."""
        score = np.zeros((self.size, 2))
        score[:, 1] = np.bincount(self.owner, nodes[self.feature], self.size)
        up, sent = score.copy(), np.zeros((self.size, 2))
        for level in reversed(self.levels):
            sent[level] = np.logaddexp.reduce(up[level][:, None, :] + edges, axis=2)
            np.add.at(up, self.parents[level], sent[level])
        full, pairs = up.copy(), np.zeros((2, 2))
        for level in self.levels:
            above = full[self.parents[level]] - sent[level]
            joint = above[:, :, None] + edges + up[level][:, None, :]
            full[level] = np.logaddexp.reduce(joint, axis=1)
            weight = np.exp(joint - np.logaddexp.reduce(full[level], axis=1)[:, None, None])
            pairs += weight.sum(axis=0)
        roots = np.flatnonzero(self.parents < 0)
        beliefs = 1 / (1 + np.exp(np.clip(full[:, 0] - full[:, 1], -700, 700)))
        return beliefs, pairs, np.logaddexp.reduce(full[roots], axis=1).sum()


def fit_pages(pages: list[Page], steps: int = 300, decay: float = 0.02) -> PageModel:
    """Fit the weights to labelled pages by gradient ascent on the likelihood."""
    names = {n: i for i, n in enumerate(sorted({x for p in pages for f in p.features for x in f}))}
    forest = _Forest(pages, names)
    labels = np.concatenate([p.labels for p in pages])
    inner = forest.parents >= 0
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[forest.parents[inner]], labels[inner]), 1)
    nodes, edges = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.zeros_like(nodes), np.zeros_like(edges)]
    for _ in range(steps):
        beliefs, expected, _ = forest.infer(nodes, edges)
        wrong = (labels - beliefs)[forest.owner]
        up = np.bincount(forest.feature, wrong, len(names)) - decay * nodes
        across = pairs - expected - decay * edges
        # Steps shrink with the gradients seen so far.
        speed[0] += up**2
        speed[1] += across**2
        nodes = nodes + 0.5 * up / np.sqrt(speed[0] + 1e-9)
        edges = edges + 0.5 * across / np.sqrt(speed[1] + 1e-9)
    return PageModel(names, nodes, edges)


@cache
def default_model() -> PageModel:
    """The model fitted to the library's own labelled pages."""
    return fit_pages([read_page(html) for html in labelled_pages()])


def main_text(page: Page, marginals: np.ndarray) -> str:
    """The blocks of content nodes, in page order, joined by line breaks."""
    return "\n".join(text for node, text in page.texts if marginals[node] > 0.5)


def extract_text(
    pages: DataFrame, model: PageModel | None = None, html: str = "html"
) -> DataFrame:
    """``pages`` with ``text``, the main text, in place of ``html``.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by a line break.  NULL, empty and text-free pages give an empty
    text; nothing is cut short.  A column called ``text`` is replaced.
    """
    model = model or default_model()
    kept = [c for c in pages.columns if c not in (html, "text")]
    source = pages.select(*kept, F.col(html).cast("string").alias("text"))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        trees = [read_page(text) for text in batch.column(len(kept)).to_pylist()]
        texts = [main_text(t, m) for t, m in zip(trees, model.marginals(trees))]
        return batch.set_column(len(kept), "text", pa.array(texts, pa.string()))

    return map_texts(source, "text", source.schema, extract)
