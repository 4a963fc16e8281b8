"""Find embeddings that point nearly the same way, by counting collisions on random lines.

Every vector is projected on many random lines, and each line's values are sorted. Around a
query lies a window of values; vectors inside it collide with the query. Near vectors
collide on almost every line, others on some. A pair whose count reaches a limit set for
the wanted recall is verified by its cosine in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.components import components, use_shared_checkpoints

SIMILARITY = 0.93
LINES = 24
RECALL = 0.9999
# Half the window in standard deviations of a near pair's distance on a line.
WINDOW = 2.0
BLOCK = 2048
STRIP = 128


def least_collisions(lines: int = LINES, recall: float = RECALL, window: float = WINDOW) -> int:
    """The highest limit that a pair exactly at the threshold reaches with chance ``recall``.

    On a line with normal weights, the distance of two unit vectors is normal with their
    own distance as its deviation, so the collisions of such a pair are binomial.
    """
    inside = math.erf(window / math.sqrt(2))
    missed = 0.0
    for limit in range(lines + 1):
        missed += math.comb(lines, limit) * inside ** limit * (1 - inside) ** (lines - limit)
        if missed > 1 - recall:
            return limit
    return lines


def collisions(unit: np.ndarray, similarity: float, lines: int = LINES):
    """Yield strips of queries as (first row, number of lines on which each vector lies in the query's window)."""
    n = len(unit)
    values = unit @ np.random.default_rng(9).standard_normal((unit.shape[1], lines))
    reach = WINDOW * math.sqrt(2 - 2 * similarity)
    places, lows, widths = (np.empty((lines, n), np.uint16) for _ in range(3))
    for line in range(lines):
        order = values[:, line].argsort()
        ordered = values[order, line]
        places[line, order] = np.arange(n)
        lows[line] = np.searchsorted(ordered, values[:, line] - reach, "left")
        widths[line] = np.searchsorted(ordered, values[:, line] + reach, "right") - lows[line]
    for start in range(0, n, STRIP):
        counts = np.zeros((min(STRIP, n - start), n), np.uint8)
        for place, low, width in zip(places, lows[:, start:start + STRIP], widths[:, start:start + STRIP]):
            counts += place - low[:, None] < width[:, None]  # below the window, the difference wraps to a large one
        yield start, counts


def _merge(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups that the links between ``one`` and ``other`` connect; ``root`` has each member's first one."""
    while True:
        a, b = root[one], root[other]
        apart = a != b
        if not apart.any():
            return
        one, other = one[apart], other[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _links(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """For each vector with links in the group: how many, and a member that leads to all that it reaches."""
    vectors = np.array(group["embedding"].tolist(), np.float64)
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, side = group["vec_id"].to_numpy(), group["own"].to_numpy()
    crossing = bool(group["crossing"].iloc[0])
    limit = least_collisions()
    number = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))

    for start, counts in collisions(unit, similarity):
        one, other = np.nonzero(counts >= limit)
        one += start
        ahead = (one < other) & ((side[one] != side[other]) | (not crossing))
        one, other = one[ahead], other[ahead]
        near = np.concatenate([np.einsum("ij,ij->i", unit[a], unit[b]) >= similarity for a, b in zip(
            np.array_split(one, len(one) // 50_000 + 1), np.array_split(other, len(one) // 50_000 + 1))])
        one, other = one[near], other[near]
        number += np.bincount(one, minlength=len(ids)) + np.bincount(other, minlength=len(ids))
        _merge(root, one, other)
    linked = np.flatnonzero(number)
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": number[linked]})


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """How many near vectors of its label each vector has, and the group that links lead to.

    ``vectors`` needs ``vec_id`` (long), ``label`` and ``embedding`` (an array of numbers). Vectors
    of one label and length are linked when their cosine is ``similarity`` or more. Those with
    a null label, or that are null, zero or hold null or non-finite numbers, link with nothing.
    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id that links lead to, itself
    included) and ``kept`` (true for that one), once for each row. Rows that share an id are
    vectors of their own that share their links' sum.

    Random lines cannot tell far vectors apart cheaply in many dimensions, so all vectors of a
    label are counted against each other: in blocks, each pair of blocks a task of its own. No
    pairs leave a task, only one row for each vector with links.
    """
    use_shared_checkpoints(vectors.sparkSession)
    usable = vectors.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)).withColumn("length", F.size("embedding"))
    sizes = usable.groupBy("label", "length").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))
    found = usable.join(sizes, ["label", "length"]) \
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")) \
        .withColumn("pair", F.explode(meets)) \
        .withColumn("crossing", F.floor(F.col("pair") / F.col("blocks")) != F.col("pair") % F.col("blocks")) \
        .select("label", "length", "pair", "own", "crossing", "vec_id", "embedding") \
        .groupBy("label", "length", "pair") \
        .applyInPandas(lambda group: _links(group, similarity), "a long, b long, links long") \
        .checkpoint()
    groups = components(found)
    links = found.groupBy("a").agg(F.sum("links").alias("n_links"))
    return vectors.select("vec_id") \
        .join(links, F.col("vec_id") == links["a"], "left") \
        .join(groups, F.col("vec_id") == groups["node"], "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"),
                F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))
