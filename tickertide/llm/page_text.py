"""Extract the main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its number of
words and its share of linked words, by the same of the blocks before and after it, and
by what kind of element it lies in. A decision tree, trained on a small labelled table,
tells main text from the rest.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm.page_examples import EXAMPLES

# Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold something other than the page's main text.
APART = frozenset("nav footer aside menu dialog button select fieldset noscript".split())
APART_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|menu|nav\w*|"
    r"breadcrumbs?|sidebar|widget\w*|footer|comments?|respond|replies|related|share|social|newsletter|subscribe|"
    r"signup|login|search|pagination|pager|toolbar|masthead|copyright|legal|skip)(?:$|[\s_-])", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

# Elements that end without a tag of their own: when one of these opens beside them, or the element around them ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"tr", "td", "th"}}

# Comments and elements whose content is no text, declarations, and tags. A page may end inside any of them.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^>]*+(?<=/)>"
    r"|<(script|style|title|template|svg|iframe|object|textarea|math|audio|video|canvas)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*?)(?:>|\Z)", re.IGNORECASE | re.DOTALL)

FEATURES = ("words", "linked", "words_before", "linked_before", "words_after", "linked_after", "apart", "article", "heading")


def _mark_apart(blocks: list[dict], marks: list[list[int]], signs: dict[str, tuple[int, int]]) -> None:
    """Set ``apart`` in the blocks of forms and named elements, unless such an element is a wrapper of the page.

    Page-wide forms and layout elements such as "content-sidebar-wrap" hold the main text too.
    They are told by two of these signs: the page's first article, its first h1, and over half
    of its words outside links. A main element is enough alone. ``marks`` has the first block of
    each element and the one behind it, ``signs`` the next block and element where a sign begins.
    """
    unlinked = [0.0, *accumulate(b["words"] * (1 - b["linked"]) for b in blocks)]
    change = [0] * (len(blocks) + 1)
    for i, (start, end) in enumerate(marks):
        held = {name for name, (block, mark) in signs.items() if i < mark and block < end}
        if "main" not in held and len(held) + (2 * (unlinked[end] - unlinked[start]) > unlinked[-1]) < 2:
            change[start] += 1
            change[end] -= 1
    for block, depth in zip(blocks, accumulate(change)):
        block["apart"] = block["apart"] or depth > 0


def text_blocks(html: str | None) -> list[dict]:
    """The page's text blocks in order: ``text``, ``words``, ``linked`` (share of words in links), ``apart``,
    ``article``, ``heading`` and ``main`` (marked so by the author of a training example)."""
    blocks: list[dict] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # tag, apart, in article, main
    marks: list[list[int]] = []
    open_marks: list[tuple[int, int]] = []  # place in open_tags, place in marks
    signs: dict[str, tuple[int, int]] = {}
    counts: dict[str, int] = {}
    link_words, in_link, heading = 0, False, False

    def end_block() -> None:
        nonlocal link_words
        words = unescape("".join(pieces)).split()
        if words:
            _, apart, article, main = open_tags[-1] if open_tags else ("", False, False, False)
            blocks.append({"text": " ".join(words), "words": len(words), "linked": min(1.0, link_words / len(words)),
                           "apart": apart, "article": article, "heading": heading, "main": main})
        pieces.clear()
        link_words = 0

    def close_last() -> str:
        closed = open_tags.pop()[0]
        counts[closed] -= 1
        if open_marks and open_marks[-1][0] == len(open_tags):
            marks[open_marks.pop()[1]][1] = len(blocks)
        return closed

    at = 0
    html = html or ""
    for tag in MARKUP.finditer(html):
        text = html[at:tag.start()]
        at = tag.end()
        pieces.append(text)
        if in_link:
            link_words += len(text.split())
        name = (tag[3] or "").lower()
        if not name or name in INLINE:
            if name == "a":
                in_link = not tag[2]
            continue
        if name == "br":
            pieces.append(" ")
            continue
        end_block()
        if name in VOID:
            continue
        if re.fullmatch("h[1-6]", name):
            heading = not tag[2]
        apart = bool(open_tags) and open_tags[-1][1]
        if name in ("main", "article", "h1") and not tag[2] and not apart:
            signs.setdefault(name, (len(blocks), len(marks)))
        if tag[2]:
            while counts.get(name) and close_last() != name:
                pass
        elif name not in ("html", "body"):
            while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in ENDED_BY.get(name, ())):
                close_last()
            _, apart, article, main = open_tags[-1] if open_tags else ("", False, False, False)
            names = " ".join(filter(None, (v for m in NAMES.findall(tag[4]) for v in m)))
            apart = apart or name in APART or name == "header" and not article
            if not apart and (name == "form" or names and APART_NAME.search(names)):
                open_marks.append((len(open_tags), len(marks)))
                marks.append([len(blocks), -1])
            open_tags.append((name, apart, article or name in ("article", "main"), main or "data-main" in tag[4]))
            counts[name] = counts.get(name, 0) + 1
    pieces.append(html[at:])
    end_block()
    for _, mark in open_marks:
        marks[mark][1] = len(blocks)
    _mark_apart(blocks, marks, signs)
    return blocks


def block_features(blocks: list[dict]) -> list[tuple[float, ...]]:
    """``FEATURES`` of each block; at a page's ends, the missing neighbour has no words."""
    sizes = [(0.0, 0.0), *((float(b["words"]), b["linked"]) for b in blocks), (0.0, 0.0)]
    return [(*sizes[i], *sizes[i - 1], *sizes[i + 1], float(b["apart"]), float(b["article"]), float(b["heading"]))
            for i, b in enumerate(blocks, 1)]


def train_block_tree(spark: SparkSession, examples: tuple[str, ...] = EXAMPLES):
    """Train the tree on example pages whose main elements are marked ``data-main``.

    Returns nested tuples (feature, threshold, tree up to it, tree above it) that end in
    True for main text, small enough to travel with every task.
    """
    rows = [(Vectors.dense(f), float(b["main"])) for page in examples
            for blocks in [text_blocks(page)] for f, b in zip(block_features(blocks), blocks)]
    labelled = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, seed=2).fit(labelled)

    def branch(node):
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), branch(node.leftChild()), branch(node.rightChild())

    return branch(model._java_obj.rootNode())


def is_main(features: tuple[float, ...], tree) -> bool:
    """The tree's answer for one block."""
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(html: str | None, tree) -> str:
    """Main blocks in page order, white space inside each turned into one space, joined by empty lines."""
    blocks = text_blocks(html)
    return "\n\n".join(b["text"] for b, f in zip(blocks, block_features(blocks)) if is_main(f, tree))


def extract_text(pages: DataFrame, html: str = "html", tree=None) -> DataFrame:
    """Add ``text``, the main text of each page in ``html``, replacing a column of that name.

    Character references are decoded. A null or empty page, or one without main text, gives
    an empty string; a page cut off in the middle gives what it has. ``tree`` defaults to one
    trained on the library's examples.
    """
    tree = train_block_tree(pages.sparkSession) if tree is None else tree

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, tree))

    return pages.withColumn("text", extracted(html))
