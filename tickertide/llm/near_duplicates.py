"""Find texts that are nearly the same, at any table size, without comparing all pairs.

Chosen-path set similarity join. A text is the set of its word shingles, and a sketch of
the set holds, for many random orders of all shingles, which of its own comes first (its
minwise token). Similar sets agree on most of these tokens. Each tree starts by branching
all texts on one token of the sketch; a branch that is still large branches again on two
others, and small nodes are compared exhaustively, sketch against sketch. Independent trees
repeat this until a pair at the threshold is missed with a chance below one in 10,000, or below
one in 1,000 where nodes are so large that they branch before a task takes them.

Groups of texts that the sketches connect are then compared on their full sets, so no link
rests on an estimate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.components import components, use_shared_checkpoints
from tickertide.llm.words import words_of

SIMILARITY = 0.8
TREES = 8
SKETCH = 96
# A node of up to so many texts is compared exhaustively.
SMALL_NODE = 64
DEPTH = 4
# More members than this in one node or group are dealt over pairs of blocks (see ``_in_blocks``).
MOST_TEXTS = 20_000
MOST_SHINGLES = 10_000_000

_MULTIPLIERS = np.random.default_rng(6).integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The text's set of shingles as sorted 64-bit hashes.

    A shingle is ``width`` words in a row, with A-Z in lower case; a text with fewer words is
    one shingle, one without words has none.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    n = max(1, len(words) - width + 1)
    seen: dict[bytes, int] = {}
    hashes = np.array([seen.get(w) or seen.setdefault(w, xxhash.xxh3_64_intdigest(w.lower())) for w in words],
                      np.uint64)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(min(width, len(words))):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def sketch(items: np.ndarray) -> np.ndarray:
    """The minwise token of ``items`` in each of ``SKETCH`` random orders."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, len(items), 4096):  # a block at a time: memory stays flat for very long texts
            product = items[at:at + 4096, None] * _MULTIPLIERS
            np.minimum(least, (product ^ (product >> np.uint64(31))).min(axis=0), out=least)
    return least


def _connect(n: int, like: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n members, the first member that links lead to.

    ``like(i, others)`` tells which of ``others`` link with i. Members already reached are
    not compared again: a group of copies costs a few passes, not all of its pairs.
    """
    root = np.arange(n)
    left = np.arange(n)
    while len(left) > 1:
        first, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            hit = like(queue.pop(), left)
            root[left[hit]] = first
            queue.extend(left[hit])
            left = left[~hit]
    return root


def _tree_links(ids: np.ndarray, tokens: np.ndarray, least: int, path: tuple[int, ...]) -> Iterator[tuple[int, int]]:
    """Links among a node's members whose sketches agree in ``least`` places or more, as (member, first member).

    ``path`` is the node's number and the places branched on since. It seeds the next draw, so
    a pair that parts on one path or in one tree has a new chance on every other.
    """
    if len(ids) > SMALL_NODE and len(path) < DEPTH:
        choose = np.random.default_rng(path)
        for place in choose.choice(np.arange(TREES, SKETCH), 2, replace=False):  # a similar pair parts only if both differ
            order = tokens[:, place].argsort(kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(tokens[order, place])) + 1):
                if len(part) > 1:
                    yield from _tree_links(ids[part], tokens[part], least, (*path, int(place)))
        return
    root = _connect(len(ids), lambda i, others: (tokens[others] == tokens[i]).sum(axis=1) >= least)
    for i in np.flatnonzero(root != np.arange(len(ids))):
        yield int(ids[i]), int(ids[root[i]])


def _node_links(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Links of all nodes in a task, whose rows arrive sorted by node."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found: set[tuple[int, int]] = set()
        node = rows["node"].to_numpy()
        edges = np.flatnonzero(np.diff(node)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(rows)]
        ids, tokens = rows["doc_id"].to_numpy(), rows["sketch"].array
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            grid = np.frombuffer(b"".join(tokens[start:end]), np.uint8).reshape(-1, SKETCH)
            found.update(_tree_links(ids[start:end], grid, least, (int(node[start]) & (1 << 64) - 1,)))
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["node"].to_numpy() == rows["node"].iloc[-1]
        cut = int(last.argmax())
        rest = rows.iloc[cut:]
        if cut:
            yield links(rows.iloc[:cut])
    if rest is not None:
        yield links(rest)


def _branch(nodes: DataFrame) -> DataFrame:
    """Branch nodes that are too large for a task on two further tokens each, as ``_tree_links`` does within one.

    A common token's node grows with the table; its texts have little else in common and
    part here. What stays together after ``DEPTH`` turns are near copies.
    """
    for _ in range(DEPTH):
        large = nodes.groupBy("node").agg(F.count("*").alias("_rows")).where(F.col("_rows") > MOST_TEXTS) \
            .select("node").checkpoint()
        if large.isEmpty():
            break
        place = TREES + F.pmod(F.xxhash64("node", "turn"), F.lit(SKETCH - TREES)) + 1
        deeper = nodes.join(large, "node", "semi") \
            .withColumn("turn", F.explode(F.array(F.lit(0), F.lit(1)))) \
            .withColumn("node", F.xxhash64("node", "turn", F.substring("sketch", place.cast("int"), F.lit(1)))) \
            .select(*nodes.columns)
        nodes = nodes.join(large, "node", "anti").select(*nodes.columns).union(deeper)
    return nodes


def _in_blocks(rows: DataFrame, key: str, size: str, most: int) -> DataFrame:
    """Drop keys with one row, and split those whose ``size`` adds up to more than ``most`` without losing a pair.

    The rows of such a key fall into g blocks by a hash of their id, and each row goes to all
    pairs of blocks with its own. Any two rows still meet, and no task holds more than two
    blocks. Adds ``block``, which is 0 for keys that stay whole.
    """
    sizes = rows.groupBy(key).agg(F.sum(size).alias("_sum"), F.count("*").alias("_rows")).where("_rows > 1") \
        .select(key, F.when(F.col("_sum") > most, F.ceil(F.col("_sum") * 2 / most)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: other != own),
                        lambda other: F.least(own, other) * F.col("_blocks") + F.greatest(own, other))
    return rows.join(sizes, key) \
        .withColumn("block", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0))).otherwise(pairs))) \
        .drop("_blocks")


def _confirmed(group: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """Links among a group's texts by the Jaccard similarity of their full shingle sets."""
    ids = group["doc_id"].to_numpy()
    sets = [shingles(t, width) for t in group["text"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(numbers.max() + 1, bool)
    percent = round(100 * similarity)
    state = {"owner": owner, "numbers": numbers, "left": len(sets)}

    def like(i: int, others: np.ndarray) -> np.ndarray:
        if len(others) < state["left"] // 2:  # forget the members that are no longer compared
            keep = np.zeros(len(sets), bool)
            keep[others] = True
            keep = keep[state["owner"]]
            state.update(owner=state["owner"][keep], numbers=state["numbers"][keep], left=len(others))
        own = numbers[starts[i]:starts[i + 1]]
        marked[own] = True
        shared = np.bincount(state["owner"][marked[state["numbers"]]], minlength=len(sets))[others]
        marked[own] = False
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    root = _connect(len(sets), like)
    linked = root != np.arange(len(sets))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``docs`` needs ``doc_id`` (long) and ``text``. Two documents are linked when the Jaccard
    similarity of their sets of ``width``-word shingles is ``similarity`` or more (compared in
    whole percent); texts without words link with nothing. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, itself included) and ``kept`` (true
    for that one). Each row comes back once; rows that share an id share a group. Null ids
    have a null group and are kept.

    Texts with equal sets count once in the search, so copies cost nothing further.
    """
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                items = shingles(text, width)
                tokens = sketch(items)
                rows.append((doc_id, len(items), xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None,
                             tokens[:TREES].astype(np.int64).tolist(), (tokens & np.uint64(255)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "roots", "sketch"]) \
                .astype({"doc_id": "Int64"})

    use_shared_checkpoints(docs.sparkSession)
    sketched = docs.select("doc_id", "text").mapInPandas(
        sketches, "doc_id long, n_shingles long, content binary, roots array<long>, sketch binary").checkpoint()
    first = sketched.where("content is not null and doc_id is not null").groupBy("content") \
        .agg(F.min(F.struct("doc_id", "n_shingles", "roots", "sketch")).alias("first"))
    texts = first.select("first.*")

    # A sketch keeps eight bits of each token, so unlike ones agree by chance in 1 of 256. A pair at
    # the threshold agrees in about similarity * SKETCH places; five deviations less is asked for.
    least = int(SKETCH * similarity - 5 * (SKETCH * similarity * (1 - similarity)) ** 0.5)
    nodes = texts.select("doc_id", "sketch", F.posexplode("roots").alias("tree", "token")) \
        .select(F.xxhash64("tree", "token").alias("node"), "doc_id", "sketch", F.lit(1).alias("one"))
    likely = _in_blocks(_branch(nodes), "node", "one", MOST_TEXTS) \
        .select(F.xxhash64("node", "block").alias("node"), "doc_id", "sketch") \
        .repartition("node").sortWithinPartitions("node") \
        .mapInPandas(partial(_node_links, least=least), "a long, b long")
    groups = components(likely).join(texts.select(F.col("doc_id").alias("node"), "n_shingles"), "node") \
        .select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "n_shingles")
    links = _in_blocks(groups, "group", "n_shingles", MOST_SHINGLES) \
        .join(docs.select("doc_id", "text"), "doc_id") \
        .select("group", "block", "doc_id", "text") \
        .groupBy("group", "block").applyInPandas(
            lambda group: _confirmed(group, width, similarity), "a long, b long")

    copies = sketched.join(first.select("content", F.col("first.doc_id").alias("node")), "content", "left")
    reached = components(links).withColumnRenamed("component", "reached")
    return copies.join(reached, "node", "left") \
        .withColumn("component_id", F.coalesce("reached", "node", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
