"""Connected components of a graph given as links, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.session import shared_root


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Have ``checkpoint()`` write to the folder that all executors share."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node, and the node itself, to the smallest of them.

    With ``large``, all neighbours count and only those above the node move; otherwise only
    the smaller neighbours count. Turns of both keep the components and end in one star each.
    """
    seen = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if large:
        seen = seen.union(links.select(F.col("b"), F.col("a")))
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = seen.join(least, "node")
    if large:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")) \
            .union(least.select("node", "least"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    ``links`` has columns ``a`` and ``b`` in any order; repeated links, links of a node to
    itself and null ends change nothing. Each turn is written to the shared checkpoint
    folder, so a lost executor costs one turn at most. The number of turns grows with the
    logarithm of the longest chain, and a node with very many links is aggregated before
    the shuffle like any other.
    """
    use_shared_checkpoints(links.sparkSession)
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    while True:
        after = _stars(_stars(now, large=True), large=False).checkpoint()
        # Done when every node has one link and no node is both an end and a centre.
        ends = after.groupBy("a").agg(F.count("*").alias("n"))
        open_ends = ends.where("n > 1").select("a").union(after.select("b").join(ends, F.col("b") == ends["a"], "semi"))
        if open_ends.isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(after.select("b", "b").distinct())
        now = after
