"""Jobs over the raw tweet and change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.times import parse_iso_utc
from tickertide.operators import messages, metrics, ordered
from tickertide.operators.latest import ARRIVAL_ORDER, latest_by_key
from tickertide.plans.common import load

MSG = ["partition", "offset"]


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics with every redelivered message collapsed to one row."""
    return messages.dedup_topics(load(spark, tables_dir, "tweet_stream"),
                                 load(spark, tables_dir, "change_stream"))


def parse_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tweets with message position, broker time and parsed event time."""
    return messages.parse_tweets(load(spark, tables_dir, "tweet_stream"))


def tweet_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet messages that cannot be scored, with the reason."""
    return messages.tweet_quarantine(load(spark, tables_dir, "tweet_stream"))


def late_tweet_report(spark: SparkSession, tables_dir: str, allowed_s: float = 60.0) -> DataFrame:
    """Tweets whose broker time is more than ``allowed_s`` after the producer's time."""
    decoded = messages.decode_tweets(load(spark, tables_dir, "tweet_stream"))
    timed = decoded.select(*MSG, parse_iso_utc(F.col("time")).alias("event_time"), "broker_time")
    lateness = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1e6)
    late = (timed.where(F.col("event_time").isNotNull())
            .withColumn("lateness_s", lateness)
            .where(F.col("lateness_s") > allowed_s))
    return messages.distinct_messages(late)


def producer_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer runs per tweet partition: tweet ids restart at zero with every run."""
    decoded = messages.decode_tweets(load(spark, tables_dir, "tweet_stream"))
    ids = (decoded.where(F.col("tweet_id").rlike(r"^[0-9]+$"))
           .select(*MSG, F.col("tweet_id").try_cast("bigint").alias("tid"))
           .where(F.col("tid").isNotNull()))
    return ordered.producer_runs(messages.distinct_messages(ids))


def tweet_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per broker minute, split into scoreable and quarantined."""
    decoded = messages.decode_tweets(load(spark, tables_dir, "tweet_stream"))
    flags = decoded.select(*MSG, F.date_trunc("minute", "broker_time").alias("minute"),
                           (F.col("is_object") & F.col("tweet_text").isNotNull()).alias("ok"))
    return (messages.distinct_messages(flags)
            .groupBy("minute")
            .agg(F.count("*").alias("messages"), F.count_if("ok").alias("scoreable"),
                 F.count_if(~F.col("ok")).alias("quarantined")))


def parse_flat_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages decoded as flat ticker changes."""
    return messages.distinct_messages(messages.parse_flat_changes(load(spark, tables_dir, "change_stream")))


def parse_nested_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages decoded as nested per-coin changes."""
    return messages.distinct_messages(messages.parse_nested_changes(load(spark, tables_dir, "change_stream")))


def valid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flat or nested change messages; the rejected ones are counted as they pass."""
    classified = messages.distinct_messages(messages.classify_changes(load(spark, tables_dir, "change_stream")))
    counted = metrics.observe_count(classified, "valid_changes", rejected=F.col("shape").isNull())
    return counted.where(F.col("shape").isNotNull()).select(*MSG, "shape", "id")


def fill_missing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid nested changes with missing horizons replaced by zero."""
    nested = messages.valid_nested_changes(
        messages.parse_nested_changes(load(spark, tables_dir, "change_stream")))
    filled = messages.fill_missing(nested.select(*MSG, "id", "token", *schemas.HORIZONS), schemas.HORIZONS)
    return messages.distinct_messages(filled)


def _valid_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.valid_flat_changes(messages.parse_flat_changes(load(spark, tables_dir, "change_stream")))


def change_message_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: valid flat change count, range, mean, first and last broker time."""
    valid = messages.distinct_messages(_valid_flat(spark, tables_dir))
    return valid.groupBy("id").agg(
        F.count("*").alias("messages"), F.min("change").alias("min_change"),
        F.max("change").alias("max_change"), F.avg("change").alias("avg_change"),
        F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"))


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid flat changes per ticker."""
    valid = messages.distinct_messages(_valid_flat(spark, tables_dir))
    q = F.percentile_approx("change", [0.5, 0.9, 0.99], 10_000)
    return (valid.groupBy("id").agg(F.count("*").alias("n"), q.alias("q"))
            .select("id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def latest_flat_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid flat change per ticker: the upsert table in batch form."""
    valid = _valid_flat(spark, tables_dir)
    return latest_by_key(valid, "id", ARRIVAL_ORDER, ["change"]).select("id", "change", "offset", "partition")


def latest_nested_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid nested change per coin slug: the upsert table in batch form."""
    valid = messages.valid_nested_changes(
        messages.parse_nested_changes(load(spark, tables_dir, "change_stream")))
    return latest_by_key(valid, "id", ARRIVAL_ORDER, ["token", *schemas.HORIZONS]).select(
        "id", "token", *schemas.HORIZONS)


def change_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change messages per outcome: usable as flat or nested, or why not.

    A producer-health view: a rise in bad_json, no_change or not_numeric
    points at the publishing side long before the tiles go stale.
    """
    reasons = messages.distinct_messages(
        messages.change_reasons(load(spark, tables_dir, "change_stream")).select(*MSG, "reason"))
    return reasons.groupBy("reason").agg(F.count("*").alias("messages"))
