"""Stream jobs run over the landed tables: each takes (spark, tables_dir).

The landed topic tables are read as file streams and processed with an
availableNow trigger into a fresh folder under the shared checkpoint root;
the job then returns the table the stream maintained.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.times import parse_iso_utc
from tickertide.operators import universe
from tickertide.operators.retention import day_of, expire
from tickertide.plans.common import load
from tickertide.plans.training import trained_model
from tickertide.session import run_dir, use_utc
from tickertide.sources import publish
from tickertide.sources.parts import PartTable
from tickertide.sources.tables import table_path
from tickertide.streaming import archive, changes, leaderboard, tweets
from tickertide.streaming.runner import message_stream, run, table_stream


def _src(tables_dir: str, name: str) -> str:
    """A glob for a landed table, whether it is one Parquet file or a folder of them.

    A file stream needs a folder or a pattern to list; the pattern also
    picks up files added later under a folder of that name.
    """
    return table_path(tables_dir, name) + "*"


def tweet_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the tweet topic with the saved model into the scored-tweet store."""
    use_utc(spark)
    _, model_path = trained_model(spark, tables_dir)
    base = run_dir(spark, "tweet_scoring_stream")
    scored, rejected = os.path.join(base, "scored"), os.path.join(base, "rejected")
    run(tweets.start_scoring(message_stream(spark, _src(tables_dir, "tweet_stream")), model_path,
                             scored, rejected, os.path.join(base, "checkpoints")))
    return spark.read.parquet(scored).select(*tweets.SCORED_COLUMNS)


def archive_tweets(spark: SparkSession, tables_dir: str) -> str:
    """Run the CSV archive stream over the tweet topic; returns the archive folder."""
    use_utc(spark)
    base = run_dir(spark, "tweet_archive_stream")
    folder = os.path.join(base, "archive")
    run([archive.start_archive(message_stream(spark, _src(tables_dir, "tweet_stream")), folder,
                              os.path.join(base, "checkpoint"))])
    return folder


def compact_tweet_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the archive's small files, day by day, and report how many there were and are."""
    return archive.merge_closed_days(spark, archive_tweets(spark, tables_dir))


def tweet_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every parsed tweet message as CSV and return the archive read back."""
    return archive.read_archive(spark, archive_tweets(spark, tables_dir))


def latest_archived_tweets(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n archived tweets with the highest numeric tweet ids."""
    archived = tweet_archive_stream(spark, tables_dir)
    numeric = archived.where(F.col("tweet_id").rlike(r"^[0-9]+$"))
    # Digit strings compare as numbers by length without leading zeros, then
    # as text: exact at any length, with no overflow.
    digits = F.regexp_replace(F.col("tweet_id"), r"^0+(?=.)", "")
    order = [F.length(digits).desc(), digits.desc(),
             parse_iso_utc(F.col("time")).desc_nulls_last(),
             F.col("partition").desc(), F.col("offset").desc()]
    top = numeric.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "partition", "offset",
                      "tweet_id", "time", "tweet_text")


def replay_tweets_to_topic(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Backfill a topic folder (default: a fresh one) from the archive: one JSON message per tweet, keyed by id."""
    dest = destination or os.path.join(run_dir(spark, "replay_tweets_to_topic"), "topic")
    publish.replay_archived(tweet_archive_stream(spark, tables_dir), dest)
    return spark.read.parquet(dest)


def flat_change_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid flat change per ticker, maintained by a stream over the change topic."""
    use_utc(spark)
    base = run_dir(spark, "flat_change_upsert")
    table = os.path.join(base, "latest")
    run([changes.start_flat_upsert(message_stream(spark, _src(tables_dir, "change_stream")), table,
                                   os.path.join(base, "checkpoint"))])
    return changes.read_table(spark, table, changes.FLAT_TABLE).select("id", "change", "offset", "partition")


def nested_change_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid nested change per coin slug, maintained by a stream."""
    use_utc(spark)
    base = run_dir(spark, "nested_change_upsert")
    table = os.path.join(base, "latest")
    run([changes.start_nested_upsert(message_stream(spark, _src(tables_dir, "change_stream")), table,
                                     os.path.join(base, "checkpoint"))])
    return changes.read_table(spark, table, changes.NESTED_TABLE).select("id", "token", *schemas.HORIZONS)


def live_candle_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candle change table kept current as candle responses land."""
    use_utc(spark)
    base = run_dir(spark, "live_candle_changes")
    uni = universe.candle_universe(load(spark, tables_dir, "exchange_listings"))
    table = os.path.join(base, "latest")
    run([changes.start_live_candle_changes(table_stream(spark, _src(tables_dir, "kline_responses"), "kline_responses"),
                                           uni, table, os.path.join(base, "messages"),
                                           os.path.join(base, "checkpoint"))])
    return changes.read_table(spark, table, changes.CANDLE_TABLE).select("id", "change")


def live_horizon_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The horizon change table kept current as chart responses land."""
    use_utc(spark)
    base = run_dir(spark, "live_horizon_changes")
    watch = universe.watchlist(load(spark, tables_dir, "coins"))
    table = os.path.join(base, "latest")
    run([changes.start_live_horizon_changes(table_stream(spark, _src(tables_dir, "chart_responses"), "chart_responses"),
                                            watch, table, os.path.join(base, "messages"),
                                            os.path.join(base, "checkpoint"))])
    return changes.read_table(spark, table, changes.HORIZON_TABLE).select("id", "token", *schemas.HORIZONS)


def running_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of distinct messages mentioning each coin, from the tweet stream."""
    use_utc(spark)
    base = run_dir(spark, "running_mention_counts")
    table = os.path.join(base, "counts")
    run([tweets.start_running_counts(message_stream(spark, _src(tables_dir, "tweet_stream")),
                                     load(spark, tables_dir, "coins"), table, os.path.join(base, "checkpoint"))])
    return tweets.read_running_counts(spark, table)


def live_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five coins per 60-second window sliding by 20 seconds over the scored-tweet stream."""
    use_utc(spark)
    base = run_dir(spark, "live_leaderboard")
    counts, board = os.path.join(base, "counts"), os.path.join(base, "emitted")
    run([leaderboard.start_live_leaderboard(table_stream(spark, _src(tables_dir, "scored_tweets"), "scored_tweets"),
                                            load(spark, tables_dir, "coins"), counts, board,
                                            os.path.join(base, "checkpoint"))])
    return leaderboard.final_leaderboard(spark, counts)


def expire_scored_tweets(spark: SparkSession, tables_dir: str, as_of=None, ttl: str = "1 minute") -> DataFrame:
    """The scored tweets that survive the retention cutoff, from a store kept by day.

    The landed store is first put into days. Without ``as_of`` the cutoff is measured from the
    newest readable time in it. The number of expired rows is written beside the store.
    """
    scored = load(spark, tables_dir, "scored_tweets")
    base = run_dir(spark, "expire_scored_tweets")
    store = PartTable(spark, os.path.join(base, "store"), schemas.SCORED_TWEET)
    store.replace(scored, day_of(), 0)
    end = as_of if as_of is not None else scored.agg(F.max(parse_iso_utc(F.col("time")))).scalar()
    report = expire(store, end, ttl)
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.text(os.path.join(base, "report"))
    return store.read()
