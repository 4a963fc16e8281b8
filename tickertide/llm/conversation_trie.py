"""A trie of the beginnings that conversations share, with what each shared turn saves.

Many conversations begin alike: the same instructions, the same first question. Each distinct
beginning is a node of the trie, and training or serving that reuses it saves its words for all
conversations but one.

Conversations are sorted by their turns over the whole cluster and cut into ranges. A task
numbers the distinct turns of its range and puts its conversations into a ternary search tree,
the median first and then those of each half, which keeps the tree balanced. One walk over the
tree then adds up members, leaves and savings. Only beginnings that continue in a neighbouring
range appear in several tasks; what these found is added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.components import use_shared_checkpoints
from tickertide.llm.words import word_count

# Bytes of a turn's code and of a node's id.
CODE = 16
# Turns in a range, on average.
RANGE_TURNS = 200_000

ROOT = bytes(CODE)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
FOUND = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, shared boolean, parent_conv_id long")


def _code(*values: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*values), 256)), 1, CODE)


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns as codes: ``conv_id``, ``path`` (codes joined), ``words`` of each turn and ``node``.

    ``node`` is the id of the trie node at which the conversation ends. See ``prefix_trie``. The
    result is written to the shared checkpoint folder, so texts are read once however often it is used.
    """
    use_shared_checkpoints(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", _code(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("code"),
        word_count(text).alias("words")).alias("said"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    said = F.array_sort(F.collect_list("said"))  # nulls are left out
    return coded.groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.aggregate("said.code", F.lit(b""), lambda path, code: F.concat(path, code)).alias("path"),
        F.col("said.words").alias("words"),
        F.aggregate("said.code", F.lit(ROOT), lambda node, code: _code(node, code)).alias("node")).checkpoint()


class TernaryTree:
    """A trie of number sequences whose branches are binary search trees of the next number."""

    def __init__(self):
        # One entry per node. Entry 0 is the empty sequence; as a link, 0 means none.
        self.number, self.parent, self.lower, self.higher, self.next = [-1], [0], [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """The node of ``sequence``, made with its beginnings where they are missing."""
        at = 0
        for number in sequence:
            links, place = self.next, at
            while (found := links[place]) and self.number[found] != number:
                links, place = self.lower if number < self.number[found] else self.higher, found
            if not found:
                found = links[place] = len(self.number)
                self.number.append(number)
                self.parent.append(at)
                for links in (self.lower, self.higher, self.next):
                    links.append(0)
            at = found
        return at

    def insert_sorted(self, rows: list[list[int]]) -> list[int]:
        """The nodes of sorted sequences, inserted from the median outwards so that all search trees are balanced."""
        nodes, parts = [0] * len(rows), [(0, len(rows))]
        while parts:
            start, end = parts.pop()
            if start < end:
                middle = (start + end) // 2
                nodes[middle] = self.insert(rows[middle])
                parts += [(start, middle), (middle + 1, end)]
        return nodes

    def walk(self) -> Iterator[int]:
        """All nodes, each after its parent."""
        left = [0]
        while left:
            at = left.pop()
            yield at
            below = [self.next[at]]
            while below:
                if child := below.pop():
                    left.append(child)
                    below += [self.lower[child], self.higher[child]]


def _shared_turns(one: bytes, other: bytes) -> int:
    """With how many equal turns two paths begin."""
    n = min(len(one), len(other)) // CODE
    a, b = (np.frombuffer(path, f"S{CODE}", n) for path in (one, other))
    return int(np.append(a != b, True).argmax())


def _range_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The trie nodes of one range, with what its own conversations add to each.

    ``rows`` has the range's distinct paths and, with no ``members``, the last path before it and the
    first one behind it. These tell which nodes other ranges have too. Such a node counts as a
    child, and its words once, only in the range where it comes first; a path that the next
    range continues is no leaf. So all sums of a node's ranges add up to those of the whole.
    """
    rows = rows.sort_values("path", ignore_index=True)
    own = rows[rows["members"] > 0]
    before = rows["path"][0] if rows["members"][0] == 0 else None
    behind = rows["path"].iloc[-1] if rows["members"].iloc[-1] == 0 else None
    paths = own["path"].tolist()
    codes, numbers = np.unique(np.frombuffer(b"".join(paths), f"S{CODE}"), return_inverse=True)
    words_of = np.zeros(len(codes), np.int64)
    words_of[numbers] = np.concatenate(own["words"].tolist())
    ends = np.cumsum([len(p) // CODE for p in paths])
    tree = TernaryTree()
    last = tree.insert_sorted([part.tolist() for part in np.split(numbers, ends[:-1])])

    size = len(tree.number)
    members, least = [0] * size, [None] * size
    for node, count, conv_id in zip(last, own["members"].tolist(), own["conv_id"].tolist()):
        members[node], least[node] = count, conv_id
    earlier = -1 if before is None else _shared_turns(before, paths[0])
    later = -1 if behind is None else _shared_turns(paths[-1], behind)
    first_path, last_path = set(), set()  # nodes that earlier ranges have too, and later ones
    for node, depth, shared, nodes in ((last[0], len(paths[0]) // CODE, earlier, first_path),
                                       (last[-1], len(paths[-1]) // CODE, later, last_path)):
        while depth >= 0:
            if depth <= shared:
                nodes.add(node)
            node, depth = tree.parent[node], depth - 1

    order = list(tree.walk())
    ids, depths = [ROOT] * size, [0] * size
    for node in order[1:]:
        up = tree.parent[node]
        ids[node] = sha256(ids[up] + codes[tree.number[node]].ljust(CODE, b"\0")).digest()[:CODE]
        depths[node] = depths[up] + 1
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in reversed(order):
        new = node not in first_path
        if not tree.next[node] and node not in last_path:
            leaves[node] = 1
        words = int(words_of[tree.number[node]]) if node else 0
        saved[node] += (members[node] - new) * words
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    shared = first_path | last_path
    found = [(ids[n], ids[tree.parent[n]] if n else None, depths[n], least[n], members[n], children[n], leaves[n], saved[n],
              n in shared, None if n == 0 or tree.parent[n] in shared else least[tree.parent[n]]) for n in order]
    return pd.DataFrame(found, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"parent_conv_id": "Int64"})


def prefix_trie(ends: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """The trie of all beginnings of conversations, from their ``sequences``; one row per node.

    ``sequences`` takes ``turns`` with ``conv_id`` (long), ``turn``, ``role`` and ``text``, ordered by
    ``turn`` (null first) and then by a digest of role and text; a null role or text is empty, rows
    without ``conv_id`` belong to no conversation, repeated rows are turns of their own. Ids in
    ``conversations`` count even without turns. Other columns are left out.

    A node is a distinct sequence of first turns, the root that of none. The result has ``node`` (an
    id that only its turns decide), ``parent``, ``depth``, ``conv_id`` (its smallest member),
    ``parent_conv_id``, ``n_convs`` (members: conversations that begin so), ``n_children``, ``n_leaves``
    (nodes without children below it, itself included) and ``saved_tokens``: over the node and all
    below it, the words of the last turn times all members but one. No conversation, no rows.

    A conversation's codes, 20 bytes a turn, are one row. Conversations with equal turns are
    counted before they are sorted, so copies cost nothing further.
    """
    paths = ends.groupBy("path").agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"),
                                     F.first("words").alias("words")).checkpoint()
    turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranged = paths.repartitionByRange(turns // range_turns + 1, "path") \
        .withColumn("range", F.spark_partition_id()).checkpoint()
    # One row per range: its first and last path, passed to the ranges beside it.
    edges = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    beside = Window.orderBy("range")
    neighbours = edges.withColumn("paths", F.array(F.lag("last").over(beside), F.lead("first").over(beside))) \
        .select("range", F.explode("paths").alias("path")) \
        .where("path is not null").withColumn("members", F.lit(0).cast("long"))
    found = ranged.unionByName(neighbours, allowMissingColumns=True) \
        .groupBy("range").applyInPandas(_range_nodes, FOUND).checkpoint()
    merged = found.where("shared").groupBy("node", "parent", "depth") \
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *SUMS]
    upper = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    return found.where("not shared").unionByName(merged, allowMissingColumns=True).join(upper, "parent", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id")).select(*columns)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the ids of each node, whose rows arrive together and sorted by id."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for key, ids in batch.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids.tolist())).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Such a digest can only be made in order, so the ids of one node pass through one task, as a stream.
    """
    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id") \
        .mapInPandas(_digests, "node binary, ends_sha256 string")
