"""Order-dependent scans over very long sequences, split into blocks.

A topic partition can hold a large share of all messages, so a window over a
whole partition would sort everything in one task. These operators cut each
sequence into fixed-size offset blocks, work inside a block with a window,
and carry the little state a block needs from the previous one through a
small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def producer_runs(ids: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Runs of a producer inside each partition, from (partition, offset, tid) rows.

    A run starts at the first row of a partition and wherever ``tid`` is
    smaller than the previous row's. Output: partition, run (1, 2, ...),
    first_offset, last_offset, messages, max_tweet_id.
    """
    b = ids.withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))
    in_block = Window.partitionBy("partition", "block").orderBy("offset")
    b = b.withColumn("prev_tid", F.lag("tid").over(in_block))

    by_block = Window.partitionBy("partition").orderBy("block")
    carry = (b.groupBy("partition", "block").agg(F.max_by("tid", "offset").alias("last_tid"))
             .withColumn("carry_tid", F.lag("last_tid").over(by_block))
             .select("partition", "block", "carry_tid"))
    prev = F.when(F.col("prev_tid").isNull(), F.col("carry_tid")).otherwise(F.col("prev_tid"))
    flagged = (b.join(carry, ["partition", "block"], "inner")
               .withColumn("start", prev.isNull() | (F.col("tid") < prev))
               .drop("prev_tid", "carry_tid"))

    base = (flagged.groupBy("partition", "block").agg(F.count_if("start").alias("starts"))
            .withColumn("run_base", F.coalesce(
                F.sum("starts").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select("partition", "block", "run_base"))
    running = F.sum(F.col("start").cast("bigint")).over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (flagged.join(base, ["partition", "block"], "inner")
                .withColumn("run", (F.col("run_base") + running).cast("int")))
    return (numbered.groupBy("partition", "run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count("*").alias("messages"), F.max("tid").alias("max_tweet_id")))
