"""Main text of web pages: boosted trees over DOM nodes, decoded down the tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the trees are learned from, at most about.
TRAINING_PAGES = 400
TREES, DEPTH = 8, 4
#: Elements without content of their own, elements whose content isn't text, and elements within a line.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "select", "button", "textarea"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements, and parts of class names and ids, that tell what a node is for.
MAIN_TAGS, OTHER_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
MAIN_PARTS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
OTHER_PARTS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "consent", "cookie",
               "disqus", "footer", "form", "header", "links", "menu", "nav", "navbar", "newsletter", "notice", "popup", "promo",
               "related", "reply", "respond", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: A new block element ends an open paragraph, a new item the item before it.
ENDS_PARAGRAPH = {"p", "div", "article", "section", "ul", "ol", "table", "h1", "h2", "h3", "h4", "h5", "h6", "nav", "footer",
                  "header", "aside", "form", "main", "pre", "blockquote"}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    parts: set[str] = field(default_factory=set)
    items: list = field(default_factory=list)  #: texts and numbers of child nodes, in page order


def parse(page: str) -> list[Node]:
    """The page's elements, parents before children; unclosed elements end with their parent."""
    nodes, open_nodes, at = [Node("html", -1, 0)], [0], 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            nodes[open_nodes[-1]].items.append(page[at:found.start()])
        at, tag = found.end(), (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if nodes[open_nodes[i]].tag == tag), 0)
            if depth:
                del open_nodes[depth:]
            continue
        for ends, news in (("p", ENDS_PARAGRAPH), ("li", {"li"})):
            if tag in news and ends in (last := [nodes[i].tag for i in open_nodes[-4:]]):
                back = len(last) - 1 - last[::-1].index(ends)
                if all(t in INLINE or t == ends for t in last[back:]):
                    del open_nodes[len(open_nodes) - len(last) + back:]
        parts = {x.lower() for a in ATTRIBUTE.finditer(found[4])
                 for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", a[1] or a[2] or a[3] or "")}
        nodes[open_nodes[-1]].items.append(len(nodes))
        nodes.append(Node(tag, open_nodes[-1], len(open_nodes), parts))
        if tag not in VOID and not found[4].endswith("/"):
            open_nodes.append(len(nodes) - 1)
    if at < len(page):
        nodes[open_nodes[-1]].items.append(page[at:])
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node: subtree text and link density, tag and attribute tokens (also of ancestors), depth, siblings."""
    n = len(nodes)
    text, link, below = np.zeros(n), np.zeros(n), np.ones(n)
    for i in range(n - 1, -1, -1):
        text[i] += sum(len(x.strip()) for x in nodes[i].items if isinstance(x, str))
        if nodes[i].tag == "a":
            link[i] = text[i]
        if i:
            up = nodes[i].parent
            text[up], link[up], below[up] = text[up] + text[i], link[up] + link[i], below[up] + below[i]
    total, rows, within = max(text[0], 1.0), [], []
    for i, node in enumerate(nodes):
        up = within[node.parent] if i else (False, False)
        within.append((up[0] or node.tag in MAIN_TAGS or bool(node.parts & MAIN_PARTS),
                       up[1] or node.tag in OTHER_TAGS or bool(node.parts & OTHER_PARTS)))
        siblings = [x for x in nodes[node.parent].items if isinstance(x, int)] if i else [0]
        around = text[node.parent] if i else total
        rows.append((
            *within[i], node.tag in MAIN_TAGS, node.tag in OTHER_TAGS, node.tag in HIDDEN, len(node.parts & MAIN_PARTS),
            len(node.parts & OTHER_PARTS), node.depth, np.log1p(text[i]), text[i] / total, text[i] / below[i],
            link[i] / max(text[i], 1.0), text[i] / max(around, 1.0), len(siblings), below[i],
            node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"), node.tag in ("ul", "ol", "li", "a")))
    return np.array(rows, dtype=np.float64)


def landmark_labels(nodes: list[Node]) -> list[int]:
    """1 in an article or main element, 0 in what is named as something else, -1 where nothing tells."""
    labels = []
    for i, node in enumerate(nodes):
        up = labels[node.parent] if i else -1
        if node.tag in OTHER_TAGS | HIDDEN or node.parts & OTHER_PARTS or up == 0:
            labels.append(0)
        else:
            labels.append(1 if node.tag in MAIN_TAGS or up == 1 else -1)
    return labels


def plain_copy(nodes: list[Node]) -> list[Node]:
    """The same page built from div elements with telling class names, as many sites do it."""
    names = {"article": {"content"}, "main": {"main"}, "nav": {"menu"}, "aside": {"sidebar"}}
    return [Node("div" if x.tag in MAIN_TAGS | OTHER_TAGS else x.tag, x.parent, x.depth,
                 x.parts | names.get(x.tag, {x.tag} if x.tag in OTHER_TAGS else set()), x.items) for x in nodes]


def learn_trees(pages: DataFrame, column: str = "html") -> list[tuple]:
    """Gradient-boosted trees that tell main-text nodes from others.

    Elements with a telling name label themselves and what they hold; each page is also
    learned from in a form without such elements. About ``TRAINING_PAGES`` pages are
    used, chosen by a hash of their content. Returns trees as nested tuples
    (feature, threshold, left, right) or leaf values, with their weights.
    """
    total = pages.count()
    share = min(1.0, TRAINING_PAGES / max(total, 1))
    sample = pages.select(F.col(column).alias("html")).filter(
        F.shiftrightunsigned(F.xxhash64("html"), 11) / F.lit(float(1 << 53)) < share)

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for page in pdf["html"].dropna():
                nodes = parse(page)
                labels = np.array(landmark_labels(nodes))
                if (labels < 0).all():
                    continue
                for form in (nodes, plain_copy(nodes)):
                    x = features(form)[labels >= 0]
                    yield pd.DataFrame({"x": list(x), "label": labels[labels >= 0].astype(float)})

    rows = sample.mapInPandas(examples, "x array<double>, label double").select(
        array_to_vector("x").alias("features"), "label").coalesce(8).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return []
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    finally:
        rows.unpersist()

    def nested(node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        return (int(node.split().featureIndex()), float(node.split().threshold()),
                nested(node.leftChild()), nested(node.rightChild()))

    return [(float(w), nested(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t._call_java("rootNode")))
            for w, t in zip(model.treeWeights, model.trees)]


def tree_values(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, threshold, left, right = tree
    return np.where(x[:, feature] <= threshold, tree_values(left, x), tree_values(right, x))


def decode(nodes: list[Node], margin: np.ndarray) -> np.ndarray:
    """The likeliest choice of main nodes in which nothing below a rejected node is kept.

    ``margin`` is half the log-odds that a node is main text. From the leaves up, each node
    adds the better of keeping and rejecting each child; from the root down, the
    better choice is taken.
    """
    keep, drop = np.array(margin, dtype=float), -np.array(margin, dtype=float)
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = np.zeros(len(nodes), dtype=bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and nodes[i].tag not in HIDDEN and keep[i] > drop[i]
    return kept


def blocks(nodes: list[Node], kept: np.ndarray, is_main: np.ndarray) -> list[str]:
    """Texts of kept nodes in page order, one per block element."""
    done, line = [], []

    def end() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            done.append(text)
        line.clear()

    todo: list = [(0, iter(nodes[0].items))]
    while todo:
        i, items = todo[-1]
        item = next(items, None)
        if item is None:
            todo.pop()
            if nodes[i].tag not in INLINE:
                end()
        elif isinstance(item, str):
            if is_main[i]:
                line.append(item)
        elif nodes[item].tag == "br":
            line.append(" ")
        elif kept[item]:
            if nodes[item].tag not in INLINE:
                end()
            todo.append((item, iter(nodes[item].items)))
        elif nodes[item].tag not in INLINE:
            end()
    end()
    return done


def main_text(page: str | None, trees: list[tuple]) -> str:
    nodes = parse(page or "")
    x = features(nodes)
    margin = sum((w * tree_values(t, x) for w, t in trees), np.zeros(len(nodes)))
    inline = np.array([n.tag in INLINE for n in nodes])
    margin[inline] = 1e-3 * np.sign(margin[inline] + 1e-9)  # part of a sentence: goes with its block
    for i in np.flatnonzero(inline):
        margin[i] = 1e-3 * np.sign(margin[nodes[i].parent] or 1.0)
    return "\n\n".join(blocks(nodes, decode(nodes, margin), margin > 0))


def extract_main_text(df: DataFrame, trees: list[tuple], column: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the page's main text: its blocks joined by an empty line.

    White space within a block becomes one blank; character references are decoded. Null and
    empty pages, and pages without main text, give an empty string. An input column named as
    ``out`` is replaced.
    """
    held = df.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, held.value) for p in pages], dtype=object)

    return df.withColumn(out, of(F.col(column)))
