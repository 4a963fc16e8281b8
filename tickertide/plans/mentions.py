"""Mention and hashtag jobs over the tweet topic and the scored-tweet store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertide.functions.text import hashtags, lower_all
from tickertide.functions.times import parse_iso_utc
from tickertide.models import price_direction
from tickertide.models.sentiment import load_model, save_model
from tickertide.operators import charts, keywords, mentions, universe
from tickertide.operators.tiles import to_payload
from tickertide.plans.common import computed, distinct_tweet_texts, load, tweet_texts
from tickertide.session import run_dir

MSG = ["partition", "offset"]

# Heavy hitters: report a tag when its estimate reaches this share of all
# (message, tag) pairs. Tags at 1 % or more are always found; tags under
# 0.5 % never are, given the sketch's error of about 0.02 %.
HEAVY_HITTER_SHARE = 0.0075
HEAVY_HITTER_K = 200
HEAVY_HITTER_TRACKED = 10_000


def coin_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alias lookup used for mention detection."""
    return mentions.coin_aliases(load(spark, tables_dir, "coins"))


def tweet_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag of each tweet message with text, in order, case kept."""
    return distinct_tweet_texts(spark, tables_dir).select(*MSG, hashtags(F.col("text")).alias("tags"))


def _message_mentions(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    coins = load(spark, tables_dir, "coins")
    found = fn(tweet_texts(spark, tables_dir).select(*MSG, "text"), coins)
    return found.select(*MSG, "coin").dropDuplicates([*MSG, "coin"])


def hashtag_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins mentioned by a hashtag equal to one of their tag aliases."""
    return _message_mentions(spark, tables_dir, mentions.hashtag_mentions)


def name_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins whose lower-case name occurs in the lower-case text."""
    return _message_mentions(spark, tables_dir, mentions.name_mentions)


def coin_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All coins each tweet message mentions, by hashtag or name, once per coin."""
    return _message_mentions(spark, tables_dir, mentions.coin_mentions)


def _scored_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = load(spark, tables_dir, "scored_tweets")
    return mentions.coin_mentions(scored.select("time", "text", "prediction"),
                                  load(spark, tables_dir, "coins"))


def sentiment_by_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and non-positive mention counts per coin over every stored row."""
    return mentions.sentiment_by_coin(_scored_mentions(spark, tables_dir))


def coin_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most mentioned coins with positive and non-positive counts."""
    return mentions.top_coins(mentions.sentiment_by_coin(_scored_mentions(spark, tables_dir)), 5)


def leaderboard_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard as one row of aligned arrays in rank order."""
    board = coin_leaderboard(spark, tables_dir)
    return to_payload(board, [F.col("rank")], {
        "coins": "coin", "positive_counts": "positive", "negative_counts": "negative"})


def _timed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = load(spark, tables_dir, "scored_tweets")
    timed = (scored.select(parse_iso_utc(F.col("time")).alias("ts"), "text", "prediction")
             .where(F.col("ts").isNotNull()))
    return mentions.coin_mentions(timed, load(spark, tables_dir, "coins"))


def hourly_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of each coin per clock hour, split into positive and non-positive."""
    m = _timed_mentions(spark, tables_dir).withColumn("hour", F.date_trunc("hour", "ts"))
    counts = mentions.sentiment_by_coin(m, ["hour"])
    return counts.select("hour", "coin", (F.col("positive") + F.col("negative")).alias("mentions"),
                         "positive", "negative")


def trending_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the five coins mentioned most above their own average of the day before."""
    return mentions.trending(hourly_mention_counts(spark, tables_dir), 5)


def daily_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's daily share of positive mentions."""
    m = _timed_mentions(spark, tables_dir).withColumn("day", F.to_date("ts"))
    counts = mentions.sentiment_by_coin(m, ["day"])
    total = F.col("positive") + F.col("negative")
    return counts.select("day", "coin", total.alias("mentions"), "positive",
                         (F.col("positive") / total).alias("positive_share"))


def mention_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of messages mentioning each unordered pair of coins together."""
    coins = load(spark, tables_dir, "coins")
    found = mentions.coin_mentions(tweet_texts(spark, tables_dir).select(*MSG, "text"), coins)
    return mentions.coin_pairs(found.select(*MSG, "coin"), MSG)


def coin_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The words that most set the tweets about a coin apart from all others, to show why people talk about it."""
    coins = load(spark, tables_dir, "coins")
    counts = computed(keywords.term_messages(distinct_tweet_texts(spark, tables_dir), coins), "coin_keywords")
    return keywords.coin_keywords(counts, coins, n)


def _message_tags(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    """(partition, offset, tag): each lower-case tag once per message."""
    texts = tweet_texts(spark, tables_dir).select(*MSG, "broker_time", "text")
    tags = texts.select(*MSG, "broker_time",
                        F.explode(F.array_distinct(lower_all(hashtags(F.col("text"))))).alias("tag"))
    return tags.dropDuplicates([*MSG, "tag"]) if dedup else tags


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k hashtags used in most messages, lower case, ties by tag."""
    counts = _message_tags(spark, tables_dir).groupBy("tag").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("tag").asc()).limit(k)
    w = Window.orderBy(F.col("messages").desc(), F.col("tag").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "messages")


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter hashtags from a mergeable frequent-items sketch (bounded memory)."""
    tags = _message_tags(spark, tables_dir)
    sketch = tags.agg(
        F.expr(f"approx_top_k(tag, {HEAVY_HITTER_K}, {HEAVY_HITTER_TRACKED})").alias("top"),
        F.count("*").alias("pairs"))
    return (sketch.select(F.explode("top").alias("t"), "pairs")
            .where(F.col("t.count") >= F.col("pairs") * F.lit(HEAVY_HITTER_SHARE))
            .select(F.col("t.item").alias("tag"), F.col("t.count").cast("bigint").alias("est_messages")))


def approx_distinct_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct lower-case hashtags per broker day (HyperLogLog++, 1 % rsd).

    Redelivered copies add no new tags, so messages need no deduplication.
    """
    tags = _message_tags(spark, tables_dir, dedup=False)
    return (tags.groupBy(F.to_date("broker_time").alias("day"))
            .agg(F.approx_count_distinct("tag", 0.01).alias("distinct_tags")))


def resolve_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of tweets that equal a coin ticker or name, ignoring case."""
    return universe.resolve_terms(tweet_texts(spark, tables_dir), load(spark, tables_dir, "coins"))


def _hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and their positive share per coin id and hour."""
    name_to_id = (load(spark, tables_dir, "coins").groupBy("name").agg(F.max_by("id", "pos").alias("id"))
                  .withColumnRenamed("name", "coin"))
    return (hourly_mention_counts(spark, tables_dir).join(name_to_id, "coin", "inner")
            .select("id", "hour", "mentions", (F.col("positive") / F.col("mentions")).alias("positive_share")))


def _one_hour_earlier(prices: DataFrame) -> DataFrame:
    """Known price changes of each hour as ``next_change`` of the hour before."""
    return (prices.where(F.col("price_change").isNotNull())
            .select("id", (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("hour"),
                    F.col("price_change").alias("next_change")))


def sentiment_vs_price_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and hour: mentions and positive share beside the hourly price change."""
    prices = charts.hourly_price_change(charts.explode_price_chart(load(spark, tables_dir, "chart_responses")))
    return (_hourly_sentiment(spark, tables_dir).join(prices, ["id", "hour"], "inner")
            .select("hour", "id", "mentions", "positive_share", "samples", "price_change"))


def sentiment_price_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, how well an hour's positive share anticipates the next hour's price change.

    Pairs each (coin, hour) with tweet sentiment to the same coin's price
    change one hour later (an equi-join on id and hour) and reports the
    number of pairs and their Pearson correlation (null under two pairs or
    without variation).
    """
    prices = charts.hourly_price_change(charts.explode_price_chart(load(spark, tables_dir, "chart_responses")))
    pairs = _hourly_sentiment(spark, tables_dir).join(_one_hour_earlier(prices), ["id", "hour"], "inner")
    return pairs.groupBy("id").agg(
        F.count("*").alias("pairs"),
        F.when(F.count("*") >= 2, F.try_divide(
            F.covar_samp("positive_share", "next_change"),
            F.stddev_samp("positive_share") * F.stddev_samp("next_change"))).alias("correlation"))


def price_direction_forecast(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Forecast for the latest fifth of all hours whether each coin's price rises in the next hour.

    An example is a coin's hour with tweets and prices, followed by an hour with a price
    change. The model learns from the earlier hours and is saved at ``path`` (default: a fresh
    folder), replacing an earlier one. Nothing later than a forecast's hour enters it: its own
    price change comes from charts fetched within the hour, and the outcomes to learn from are
    those that charts showed by the end of the first forecast hour. If earlier hours exist but
    none of their outcomes was known by then, the chance is one half; without earlier hours it
    is null.
    """
    samples = computed(charts.explode_price_chart(load(spark, tables_dir, "chart_responses"))
                       .select("id", "fetched_at", "ts", "price"), "price_direction_forecast")
    an_hour = F.expr("INTERVAL 1 HOUR")
    prices = charts.hourly_price_change(samples)
    in_time = charts.hourly_price_change(samples.where(F.col("fetched_at") < F.date_trunc("hour", "ts") + an_hour))
    examples = computed(
        _hourly_sentiment(spark, tables_dir).join(prices.select("id", "hour"), ["id", "hour"])
        .join(_one_hour_earlier(prices), ["id", "hour"])
        .join(in_time.select("id", "hour", F.col("price_change").alias("known_change")), ["id", "hour"], "left"),
        "price_direction_forecast")

    hours = F.array_sort(F.collect_set("hour"))
    first, start = examples.agg(F.min("hour"), F.get(hours, (F.size(hours) * 4 / 5).cast("int"))).first()
    begin = F.lit(start).cast("timestamp")
    tests = examples.where(F.col("hour") >= begin)
    known = charts.hourly_price_change(samples.where(F.col("fetched_at") < begin + an_hour))
    train = (examples.where(F.col("hour") < begin).drop("next_change").join(_one_hour_earlier(known), ["id", "hour"])
             .withColumn("label", (F.col("next_change") > 0).cast("double")))
    if train.isEmpty():
        forecasts = tests.withColumn("probability", F.lit(None if first == start else 0.5).cast("double"))
    else:
        target = path or os.path.join(run_dir(spark, "price_direction_forecast"), "model")
        save_model(price_direction.fit_direction(train), target, replace=path is not None)
        forecasts = price_direction.forecast(load_model(target), tests)
    return forecasts.select("hour", "id", (F.col("next_change") > 0).cast("int").alias("rise"), "probability",
                            (F.col("probability") > 0.5).cast("int").alias("prediction"))
