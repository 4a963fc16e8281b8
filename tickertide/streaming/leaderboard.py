"""Top coins per sliding window over the scored-tweet stream.

Each micro-batch adds its per-(window, coin) counts as a new version of a
counts table; windows become final when the event-time watermark (newest
event time seen minus the allowed delay) passes their end, and are then
ranked and emitted. Counts are kept for every row: a late tweet still
reaches them, and a window whose result it changes is emitted again.
"""

from __future__ import annotations

import sys
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.functions.times import parse_iso_utc
from tickertide.operators import mentions
from tickertide.sources.snapshots import VersionedTable
from tickertide.streaming.runner import start

COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("coin", T.StringType()),
    T.StructField("positive", T.LongType()),
    T.StructField("negative", T.LongType()),
    T.StructField("max_event_time", T.TimestampType()),
])
NEWEST = T.StructType([T.StructField("event_time", T.TimestampType())])
BOARD = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("coin", T.StringType()),
    T.StructField("positive", T.LongType()),
    T.StructField("negative", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def window_counts(scored: DataFrame, coins: DataFrame, size: str, slide: str) -> DataFrame:
    """Per (window, coin): positive and non-positive mentions of the rows in ``scored``."""
    timed = (scored.select(parse_iso_utc(F.col("time")).alias("ts"), "text", "prediction")
             .where(F.col("ts").isNotNull()))
    found = mentions.coin_mentions(timed, coins).withColumn("w", F.window("ts", size, slide))
    pos = mentions.is_positive()
    return (found.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "coin")
            .agg(F.count_if(pos).alias("positive"), F.count_if(~pos).alias("negative"),
                 F.max("ts").alias("max_event_time")))


def rank_windows(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top k coins per window over summed counts, total descending, ties by name."""
    summed = counts.groupBy("window_start", "window_end", "coin").agg(
        F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    ranked = mentions.top_coins_per_group(summed, ["window_start", "window_end"], k)
    return ranked.select("window_start", "window_end", "rank", "coin", "positive", "negative")


class WindowCounts:
    """Per-batch count deltas plus periodic compactions, so a read touches few versions.

    ``deltas/v=N`` holds batch N's counts; ``compacted/v=N`` the sum of all
    counts up to batch N. Reading up to N takes the newest compaction at or
    before N and the deltas after it.
    """

    def __init__(self, spark, path: str, compact_every: int = 50):
        self.deltas = VersionedTable(spark, f"{path}/deltas", COUNTS)
        self.compacted = VersionedTable(spark, f"{path}/compacted", COUNTS)
        self.compact_every = compact_every

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Store batch ``batch_id``'s counts; compact every ``compact_every`` batches."""
        self.deltas.write(counts, batch_id)
        if batch_id > 0 and batch_id % self.compact_every == 0 and not self.compacted.has(batch_id):
            # Sorted by window, so that a later read of a few windows skips the rest of the files.
            summed = _sum_counts(self.upto(batch_id))
            self.compacted.write(summed.repartitionByRange("window_end").sortWithinPartitions("window_end"), batch_id)

    def upto(self, batch_id: int) -> DataFrame:
        """All counts up to and including batch ``batch_id``."""
        spark = self.deltas.spark
        newest = self.compacted.newest_at_or_before(batch_id)
        base = newest[0] if newest else -1
        paths = [p for _, p in sorted(self.deltas.complete_between(base, batch_id).items())]
        parts = [spark.read.schema(COUNTS).parquet(newest[1])] if newest else []
        if paths:
            parts.append(spark.read.schema(COUNTS).parquet(*paths))
        if not parts:
            return self.deltas.empty()
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "coin").agg(
        F.sum("positive").alias("positive"), F.sum("negative").alias("negative"),
        F.max("max_event_time").alias("max_event_time"))


def start_live_leaderboard(scored: DataFrame, coins: DataFrame, counts_path: str, board_path: str,
                           checkpoint: str, size: str = "60 seconds", slide: str = "20 seconds",
                           delay_s: int = 60, k: int = 5, available_now: bool = True,
                           compact_every: int = 50, trigger: str = "20 seconds"):
    """Rank the top ``k`` coins per sliding window as scored tweets arrive.

    Each micro-batch adds its per-(window, coin) counts; windows whose end
    the event-time watermark (newest event time minus ``delay_s``) has just
    passed are ranked over all counts so far and emitted. Rows that come later
    still count: the windows they fall in are ranked again, and those with
    another result are emitted once more. A batch reads the counts of these windows
    only. ``trigger`` is how often batches start on a running stream.
    """
    spark = scored.sparkSession
    counts_table = WindowCounts(spark, counts_path, compact_every)
    board_table = VersionedTable(spark, board_path, BOARD)
    newest_table = VersionedTable(spark, f"{counts_path}/newest", NEWEST)

    late = timedelta(seconds=delay_s)

    def step(batch: DataFrame, batch_id: int) -> None:
        """Count the batch, then emit the windows that have become final and those that it corrects."""
        if not counts_table.deltas.has(batch_id):
            counts_table.add(window_counts(batch, coins, size, slide), batch_id)
        if board_table.has(batch_id):
            return
        # One row per batch: the newest event time seen up to it.
        seen = newest_table.latest(before=batch_id)
        own = spark.read.schema(COUNTS).parquet(*counts_table.deltas.complete_between(batch_id - 1, batch_id).values())
        batch_times = own.select(F.col("max_event_time").alias("event_time"))
        newest_table.write(seen.union(batch_times).agg(F.max("event_time").alias("event_time")).coalesce(1), batch_id)
        before, now = (t.first() for t in (seen, newest_table.latest(before=batch_id + 1)))
        closed_before = F.col("window_end") <= F.lit(before.event_time - late if before else None)
        closed = F.col("window_end") <= F.lit(now.event_time - late if now and now.event_time else None)
        counts = counts_table.upto(batch_id).where(closed)
        emitted = rank_windows(counts.where(~F.coalesce(closed_before, F.lit(False))), k)
        touched = own.where(closed_before).select("window_start").distinct()
        if not touched.isEmpty():
            after, previous = (rank_windows(c.where(closed_before).join(touched, "window_start", "semi"), k)
                               for c in (counts, counts_table.upto(batch_id - 1)))
            # Counts only grow, so a window whose result changed has a row that it did not have before.
            changed = after.exceptAll(previous).select("window_start").distinct()
            emitted = emitted.union(after.join(changed, "window_start", "semi").select(*emitted.columns))
        board_table.write(emitted.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    writer = scored.writeStream.outputMode("append").foreachBatch(step)
    return start(writer, checkpoint, available_now, trigger)


def final_leaderboard(spark: SparkSession, counts_path: str, k: int = 5) -> DataFrame:
    """The ranking over every counted row, late ones included."""
    counts = WindowCounts(spark, counts_path)
    newest = counts.deltas.newest_at_or_before(sys.maxsize)
    return rank_windows(counts.upto(newest[0] if newest else -1), k)


def emitted_windows(spark: SparkSession, board_path: str) -> DataFrame:
    """All windows as they were emitted, corrected ones once more, with the ``batch`` that did it."""
    return VersionedTable(spark, board_path, BOARD).all_versions()


def current_windows(spark: SparkSession, board_path: str) -> DataFrame:
    """The windows emitted so far, each with its newest result."""
    emitted = emitted_windows(spark, board_path)
    newest = emitted.groupBy("window_start").agg(F.max("batch").alias("batch"))
    return emitted.join(newest, ["window_start", "batch"]).select("window_start", "window_end", "rank", "coin", "positive", "negative")
