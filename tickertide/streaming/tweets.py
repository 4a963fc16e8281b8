"""Tweet streams: scoring into the store and running mention counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertide.models import sentiment
from tickertide.operators import mentions
from tickertide.operators.messages import decode_tweets, quarantine_reason
from tickertide.sources.parts import PartTable
from tickertide.streaming.runner import distinct_stream_messages, start, upsert_rows

SCORED_COLUMNS = ["partition", "offset", "tweet_id", "time", "text", "prediction"]
COUNTS_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("tweets", T.LongType()),
])


def start_scoring(messages: DataFrame, model_path: str, scored_path: str, rejected_path: str,
                  checkpoint_dir: str, available_now: bool = True, sink_format: str = "parquet",
                  sink_options: dict[str, str] | None = None) -> list:
    """Score tweets with text into an append-only table; set the others aside.

    The saved model is loaded from ``model_path``. Two file-sink queries share
    the decoding: scored rows and rejected rows (with the reason). Each has its
    own checkpoint, so both are exactly once. The store is partitioned by the
    UTC day of the broker time, so time-range reads skip whole
    days. ``sink_format`` and ``sink_options`` point the scored rows at
    another streaming sink (a document store's connector, for instance);
    ``scored_path`` is then passed as its ``path`` option only for file formats.
    """
    model = sentiment.load_model(model_path)
    decoded = decode_tweets(distinct_stream_messages(messages))
    scoreable = (decoded.where(F.col("tweet_text").isNotNull())
                 .select("partition", "offset", "tweet_id", "time", F.col("tweet_text").alias("text"),
                         F.to_date("broker_time").alias("day")))
    scored = sentiment.score(model, scoreable).select(*SCORED_COLUMNS, "day")
    rejected = (decoded.where(~F.col("is_object") | F.col("tweet_text").isNull())
                .select("partition", "offset", quarantine_reason(decoded).alias("reason"), "raw"))
    writer = scored.writeStream.format(sink_format).options(**(sink_options or {})).outputMode("append")
    if sink_format in ("parquet", "orc", "json", "csv"):
        writer = writer.option("path", scored_path).partitionBy("day")
    q1 = start(writer, os.path.join(checkpoint_dir, "scored"), available_now)
    q2 = start(rejected.writeStream.format("parquet").option("path", rejected_path).outputMode("append"),
               os.path.join(checkpoint_dir, "rejected"), available_now)
    return [q1, q2]


def start_running_counts(messages: DataFrame, coins: DataFrame, table_path: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Running number of distinct messages mentioning each coin, upserted each micro-batch."""
    spark = messages.sparkSession
    decoded = decode_tweets(distinct_stream_messages(messages))
    texts = decoded.where(F.col("tweet_text").isNotNull()).select(F.col("tweet_text").alias("text"))
    counts = mentions.coin_mentions(texts, coins).groupBy("coin").agg(F.count("*").alias("tweets"))
    table = PartTable(spark, table_path, COUNTS_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        """Replace the counts of the coins this batch changed."""
        upsert_rows(table, batch.select("coin", "tweets"), "coin", batch_id,
                    lambda previous, changed: previous.join(changed.select("coin"), "coin", "left_anti").unionByName(changed))

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint_dir, available_now)


def read_running_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest state of the running mention counts."""
    return PartTable(spark, table_path, COUNTS_SCHEMA).read()
