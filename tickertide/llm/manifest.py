"""A manifest that proves which records a data set holds, and that none was changed.

Records are the leaves of hash trees, one tree for each group, whose top hashes are the
leaves of one more tree. A record's proof is the hashes beside its way to the root: with it,
anyone can check a single record against the root.

The leaves of a tree lie in aligned blocks, each hashed by one task. The blocks then build
the upper levels by a butterfly exchange: in every round, as many neighbouring subtrees as
the tree's fanout swap their hashes, block by block, and each block hashes their parent for
itself. That repeats some hashing, but each block ends with all hashes above it, and no
second pass has to carry them down the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.components import use_shared_checkpoints

FANOUT = 3
# Levels within a block: FANOUT to this power is the number of leaves that a task hashes at once.
HEIGHT = 7


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record in hex. Each value is written as its length in bytes, a colon and itself, or - if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def root_of(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when the hashes of ``proof`` stand beside its way."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes in ``proof``, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["left"], side["right"])), ""), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _quotient(number: Column, divisor: Column | int) -> Column:
    return F.floor(number / divisor).cast("long")


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the leaf's number in its tree from 0, and ``leaves``, the number of leaves of the tree.

    Leaves are sorted over the whole cluster. Running totals of the sorted partitions' counts,
    one row for each partition and tree, turn a leaf's place in its partition into that in its tree.
    """
    order = ["tree", "key", "leaf"]
    partition = F.shiftright("at", 33)
    ordered = leaves.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("at", F.monotonically_increasing_id()).withColumn("partition", partition).checkpoint()
    runs = ordered.groupBy("tree", "partition").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1))
    return ordered.join(runs.select("tree", "partition", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                                    F.sum("rows").over(tree).alias("leaves")), ["tree", "partition"]) \
        .withColumn("place", F.col("at") + F.col("shift")).drop("at", "partition", "shift")


def _hashed_blocks(leaves: DataFrame, height: int) -> DataFrame:
    """One row per block: its ``rows`` in order, and ``levels``, all hashes of its subtree from the leaves up.

    A tree with one block ends where one hash is left. In a larger tree all blocks have the
    same height, so a short last block is hashed as often as the others.
    """
    width = FANOUT ** height
    steps = F.array(*[F.lit(FANOUT ** n) for n in range(height)])

    def above(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        runs = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
        return F.array_append(levels, F.transform(runs, lambda i: F.sha2(_joined(F.slice(nodes, i, FANOUT)), 256)))

    return _placed(leaves) \
        .groupBy("tree", _quotient(F.col("place"), width).alias("block"), F.ceil(F.col("leaves") / width).alias("blocks")) \
        .agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("members")) \
        .withColumn("steps", F.when(F.col("blocks") > 1, steps)
                    .otherwise(F.filter(steps, lambda s: s < F.size("members")))) \
        .select("tree", "block", "blocks", "steps", F.col("members.row").alias("rows"),
                F.aggregate("steps", F.array("members.leaf"), above).alias("levels")) \
        .checkpoint()


def _swap(blocks: DataFrame, stride: int) -> DataFrame:
    """One round of the exchange among subtrees of ``stride`` blocks: each block gets its parent and the proof for it.

    A block deals with those at its own place in the neighbouring subtrees. Where the last
    subtree of a tree is short, its blocks take turns for the places that it lacks.
    """
    subtree = _quotient(F.col("block"), stride)
    own = F.col("block") - subtree * stride
    present = F.least(F.lit(stride), F.col("blocks") - subtree * stride)
    unfinished = F.col("blocks") > stride
    sent = blocks.withColumn("subtree", subtree).withColumn("own", own).withColumn("place", F.explode(
        F.when(unfinished, F.sequence(own, F.lit(stride - 1).cast("long"), present)).otherwise(F.array(own))))
    met = Window.partitionBy("tree", _quotient(F.col("subtree"), FANOUT), "place")
    nodes = F.array_sort(F.collect_list(F.struct("subtree", "node")).over(met))
    return sent.withColumn("nodes", nodes).where("place = own") \
        .withColumn("left", _joined(F.filter("nodes", lambda n: n["subtree"] < F.col("subtree"))["node"])) \
        .withColumn("right", _joined(F.filter("nodes", lambda n: n["subtree"] > F.col("subtree"))["node"])) \
        .select("tree", "block", "blocks",
                F.when(unfinished, F.sha2(F.concat("left", "node", "right"), 256)).otherwise(F.col("node")).alias("node"),
                F.when(unfinished, F.array_append("proof", F.struct("left", "right")))
                .otherwise(F.col("proof")).alias("proof"))


def _exchanged(blocks: DataFrame) -> DataFrame:
    """For each block, ``node``, the top hash of its tree, and ``proof``, the hashes beside the way from block to top."""
    state = blocks.select("tree", "block", "blocks", F.element_at(F.element_at("levels", -1), 1).alias("node"),
                          F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    stride = 1
    while stride < most:
        state = _swap(state, stride)
        stride *= FANOUT
    return state.drop("blocks")


def _leaf_proofs(blocks: DataFrame, state: DataFrame, *more: str) -> DataFrame:
    """One row per leaf: its ``row``, its whole ``proof``, ``node`` and the columns ``more`` of ``state``."""
    def within(i: Column) -> Column:
        def beside(step: Column, level: Column) -> Column:
            nodes = F.get("levels", level)
            own = _quotient(i, step).cast("int")
            first = own - own % FANOUT
            return F.struct(_joined(F.slice(nodes, first + 1, own - first)).alias("left"),
                            _joined(F.slice(nodes, own + 2, first + FANOUT - 1 - own)).alias("right"))
        return F.transform("steps", beside)

    proved = F.transform("rows", lambda row, i: F.struct(row.alias("row"), F.concat(within(i), "proof").alias("proof")))
    return blocks.join(state, ["tree", "block"]) \
        .select("node", *more, F.explode(proved).alias("leaf")).select("node", *more, "leaf.*")


def add_proofs(records: DataFrame, key: str, group: str, leaf: str, height: int = HEIGHT) -> DataFrame:
    """Add each record's proof in the data set: ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column with a record's digest (see ``record_digest``). Within each ``group``
    records are ordered by ``key`` and then by digest, groups by their bytes as UTF-8, nulls first
    in both. While several hashes remain, every ``FANOUT`` in a row become their SHA-256 as
    text in hex; the last run may be shorter. That gives a ``subroot`` for each group, and in
    the same way from these the ``root``. ``proof`` lists for each level the hashes ``left`` and
    ``right`` of the record's own, each side joined. ``root_of`` turns digest and proof into a root.

    Repeated records are leaves of their own. All other columns stay, those of the added names
    are replaced; pass ids and digests rather than texts, of types that can be sorted. An
    empty table gives an empty result. ``height`` sets the leaves in a task, not the result.
    """
    use_shared_checkpoints(records.sparkSession)
    kept = [c for c in records.columns if c not in ("subroot", "root", "proof")]
    blocks = _hashed_blocks(records.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(key).alias("key"),
        F.col(leaf).alias("leaf"), F.struct(*kept).alias("row")), height)
    state = _exchanged(blocks)
    groups = _hashed_blocks(state.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("node").alias("leaf"), F.struct("tree").alias("row")), height)
    roots = _leaf_proofs(groups, _exchanged(groups)) \
        .select("row.tree", F.col("node").alias("root"), F.col("proof").alias("last"))
    whole = state.join(roots, "tree").withColumn("proof", F.concat("proof", "last")).drop("last")
    return _leaf_proofs(blocks, whole, "root").select("row.*", F.col("node").alias("subroot"), "root", "proof")
