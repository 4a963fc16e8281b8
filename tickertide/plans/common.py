"""Helpers shared by the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators.messages import decode_tweets, distinct_messages
from tickertide.session import run_dir, use_utc
from tickertide.sources.tables import read_table


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a landed table with the session's clock in UTC."""
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def tweet_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded tweet messages with non-null text: partition, offset, broker_time, text."""
    decoded = decode_tweets(load(spark, tables_dir, "tweet_stream"))
    return decoded.where(F.col("tweet_text").isNotNull()).select(
        "partition", "offset", "broker_time", F.col("tweet_text").alias("text"))


def distinct_tweet_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tweet_texts`` with redelivered copies collapsed."""
    return distinct_messages(tweet_texts(spark, tables_dir))


def computed(result: DataFrame, job: str) -> DataFrame:
    """``result`` written once to the shared folder and read back, for jobs that use it more than once."""
    path = os.path.join(run_dir(result.sparkSession, job), "computed")
    result.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)
