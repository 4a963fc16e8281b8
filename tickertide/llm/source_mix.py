"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.llm.words import word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 20
# Draws tried for each source, of which the one nearest to its target is taken.
DRAWS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Tokens to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources take
    ``weights`` in turn, ordered by code point with null last, and share the sum of
    all sizes in proportion. No target exceeds ``most_repeats`` times its source;
    what is above that goes to the other sources by weight, until none is above.

    With sources ordered by cap over weight, those that end at their cap come first,
    so running sums give the final level at once instead of by repeated resharing.
    The windows see one row per source, never the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                       (turn + 1).cast("int"))) \
        .withColumn("cap", F.col("source_size").cast("double") * most_repeats)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", left / weight_left)
    # The level that holds is the first one that its own source's cap does not cut.
    final = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                         F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(final["level"] * F.col("weight"), F.col("cap"))).alias("target"))


def _draw(seed: Column) -> Column:
    """A number from 0 to 1 that the document's id and ``seed`` decide."""
    return F.pmod(F.xxhash64(F.col("doc_id"), seed.cast("long")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                size: Column | None = None, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; the result keeps its columns and
    adds ``size`` (words of the text unless ``size`` says otherwise), ``source_size``,
    ``target`` and ``copies``, replacing columns of these names. A source's rate is
    target / source size. Each of its documents is taken floor(rate) times, and once more
    when a hash of its id falls below the fraction, so reruns agree and rows repeated in
    the input decide alike. In a source of few or uneven documents one draw can stray far
    from the target, so each source uses the best of ``DRAWS`` seeds. Null texts have size 0; a null source is a source of its own;
    sources without words get no copies; an empty table gives an empty result.
    """
    sized = docs.withColumn("size", word_count(F.col("text")) if size is None else size)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, most_repeats) \
        .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)) \
        .withColumnRenamed("source", "_source")
    fraction = F.col("_rate") - F.floor("_rate")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    def miss(seed: int) -> Column:
        taken = F.sum(F.when(_draw(F.lit(seed)) < fraction, F.col("size")).otherwise(0))
        return F.struct(F.abs(taken - fraction * F.col("source_size")).alias("miss"), F.lit(seed).alias("seed"))

    seeded = sized.select("doc_id", "source", "size").join(targets, same_source) \
        .groupBy("_source", "source_size", "target", "_rate") \
        .agg(F.array_min(F.array(*[miss(seed + i) for i in range(DRAWS)]))["seed"].alias("_seed"))
    kept = [c for c in sized.columns if c not in ("source_size", "target", "copies")]
    return sized.select(*kept).join(seeded, same_source) \
        .withColumn("copies", F.floor("_rate").cast("int") + (_draw(F.col("_seed")) < fraction).cast("int")) \
        .drop("_source", "_rate", "_seed")


def expand_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy: a document taken twice is there twice, one not taken is gone."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .drop("_copy")
