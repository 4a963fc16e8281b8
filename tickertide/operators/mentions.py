"""Coin mentions in tweets: aliases, hashtag and name matching, counts.

A tweet mentions a coin when one of its hashtags equals a tag alias of the
coin ('#' + symbol or '#' + name, lower case) or when the coin's lower-case
name occurs anywhere in the lower-case text. Each coin counts once per
tweet. Matching is a single join of the tweets with one row per coin, so no
per-tweet deduplication (and no shuffle of tweets) is needed; only per-coin
partial counts cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.text import hashtags


def coin_aliases(coins: DataFrame) -> DataFrame:
    """Alias lookup: (kind, alias) -> display name of the coin with the greatest pos.

    kind 'name': lower(name); kind 'tag': '#' + lower(symbol) and '#' + lower(name).
    """
    name_lc = F.lower(F.col("name"))
    candidates = (
        coins.select(F.lit("name").alias("kind"), name_lc.alias("alias"), "name", "pos")
        .unionByName(coins.select(F.lit("tag").alias("kind"),
                                  F.concat(F.lit("#"), F.lower(F.col("symbol"))).alias("alias"),
                                  "name", "pos"))
        .unionByName(coins.select(F.lit("tag").alias("kind"),
                                  F.concat(F.lit("#"), name_lc).alias("alias"), "name", "pos")))
    owner = F.max_by(F.struct("name", "pos"), "pos")
    return (candidates.where(F.col("alias").isNotNull() & F.col("name").isNotNull())
            .groupBy("kind", "alias").agg(owner.alias("o"))
            .select("kind", "alias", F.col("o.name").alias("coin"), F.col("o.pos").alias("pos")))


def mention_targets(coins: DataFrame) -> DataFrame:
    """One row per display name with the tag aliases it owns and its name alias.

    A name alias is the lower-case name itself, so a display name owns at
    most one (none when a later coin with the same lower-case name owns it).
    """
    aliases = coin_aliases(coins)
    return (aliases.groupBy("coin")
            .agg(F.collect_set(F.when(F.col("kind") == "tag", F.col("alias"))).alias("tag_aliases"),
                 F.max(F.when(F.col("kind") == "name", F.col("alias"))).alias("name_alias")))


def lower_tags(text: Column) -> Column:
    """The hashtags of ``text``, each in lower case.

    Tags hold no spaces, so joining, lower-casing once and splitting again
    equals lower-casing each tag, without a per-element lambda.
    """
    tags = hashtags(text)
    return F.when(F.size(tags) > 0, F.split(F.lower(F.array_join(tags, " ")), " ")) \
        .otherwise(F.array().cast("array<string>"))


def with_match_columns(tweets: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the lower-case text and lower-case hashtags used by the matchers."""
    text = F.col(text_col)
    return (tweets.where(text.isNotNull())
            .withColumn("_text_lc", F.lower(text))
            .withColumn("_tags_lc", lower_tags(text)))


def _mention_join(tweets: DataFrame, coins: DataFrame, text_col: str, by_tag: bool) -> DataFrame:
    """Join tweets with the coins whose name, or with ``by_tag`` also a tag alias, they hold.

    The coin list is a small dimension, so Spark broadcasts it and tests the condition inside
    each tweet's task; no tweet is shuffled.
    """
    hit = F.coalesce(F.col("_text_lc").contains(F.col("name_alias")), F.lit(False))
    if by_tag:
        hit = hit | F.coalesce(F.arrays_overlap(F.col("_tags_lc"), F.col("tag_aliases")), F.lit(False))
    return with_match_columns(tweets, text_col).join(mention_targets(coins), hit) \
        .drop("_text_lc", "_tags_lc", "tag_aliases", "name_alias")


def coin_mentions(tweets: DataFrame, coins: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per (tweet row, mentioned coin); tweet columns are kept, ``coin`` is added.

    Rows with null text mention nothing. Matching is by hashtag or by name.
    """
    return _mention_join(tweets, coins, text_col, by_tag=True)


def hashtag_mentions(tweets: DataFrame, coins: DataFrame, text_col: str = "text") -> DataFrame:
    """Mentions through a hashtag equal to a tag alias, ignoring case.

    Each distinct hashtag joins the alias it equals. A tweet that uses several aliases of a
    coin counts once: only the row of the first of them stays.
    """
    aliases = mention_targets(coins).select("coin", "tag_aliases", F.explode("tag_aliases").alias("_tag"))
    return (with_match_columns(tweets, text_col)
            .withColumn("_tag", F.explode(F.array_distinct("_tags_lc")))
            .join(aliases, "_tag")
            .where(F.get(F.array_intersect("tag_aliases", "_tags_lc"), F.lit(0)) == F.col("_tag"))
            .drop("_tag", "_text_lc", "_tags_lc", "tag_aliases"))


def name_mentions(tweets: DataFrame, coins: DataFrame, text_col: str = "text") -> DataFrame:
    """Mentions through a name alias occurring anywhere in the lower-case text."""
    return _mention_join(tweets, coins, text_col, by_tag=False)


def is_positive():
    """Positive means a prediction of exactly 1.0; null and anything else are not."""
    return F.coalesce(F.col("prediction") == F.lit(1.0), F.lit(False))


def sentiment_by_coin(mentions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per coin (and extra keys), positive and non-positive mention counts."""
    group = (keys or []) + ["coin"]
    pos = is_positive()
    return mentions.groupBy(*group).agg(F.count_if(pos).alias("positive"),
                                        F.count_if(~pos).alias("negative"))


def top_coins(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k coins with most mentions, ties by name; ranked 1..k."""
    total = (F.col("positive") + F.col("negative"))
    top = counts.withColumn("total", total).orderBy(F.col("total").desc(), F.col("coin").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("coin").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "coin", "positive",
                      "negative", "total")


def top_coins_per_group(counts: DataFrame, group: list[str], k: int = 5) -> DataFrame:
    """Top k coins inside each group (e.g. each time window), ranked 1..k."""
    total = F.col("positive") + F.col("negative")
    w = Window.partitionBy(*group).orderBy(total.desc(), F.col("coin").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def coin_pairs(mentions: DataFrame, key: list[str]) -> DataFrame:
    """Per unordered pair of coins, the number of messages mentioning both.

    Coins of one message are gathered into a sorted array and paired within
    it, so the work per message is m(m-1)/2 for its m coins.
    """
    per_msg = mentions.groupBy(*key).agg(F.array_sort(F.collect_set("coin")).alias("coins"))
    pairs = per_msg.where(F.size("coins") > 1).select(
        F.explode(F.transform(
            F.sequence(F.lit(0), F.size("coins") - 1),
            lambda i: F.transform(F.slice(F.col("coins"), i + 2, F.size("coins")),
                                  lambda b: F.struct(F.element_at("coins", i + 1).alias("coin_a"),
                                                     b.alias("coin_b"))))).alias("row_pairs"))
    return (pairs.select(F.explode("row_pairs").alias("p"))
            .groupBy(F.col("p.coin_a").alias("coin_a"), F.col("p.coin_b").alias("coin_b"))
            .agg(F.count("*").alias("tweets")))


def trending(hourly: DataFrame, n: int = 5) -> DataFrame:
    """Per hour, the n coins mentioned most above their own hourly average of the 24 hours before.

    ``hourly`` has ``hour``, ``coin`` and ``mentions``; hours without a row count as none. Coins
    at or below their average are left out, and ties go by name.
    """
    day_before = Window.partitionBy("coin").orderBy(F.unix_seconds("hour")).rangeBetween(-24 * 3600, -3600)
    counted = hourly.select("hour", "coin", "mentions",
                            F.coalesce(F.sum("mentions").over(day_before), F.lit(0)).alias("previous_day"))
    above = F.col("mentions") * 24 - F.col("previous_day")
    by_surplus = Window.partitionBy("hour").orderBy(above.desc(), "coin")
    return (counted.where(above > 0).withColumn("rank", F.row_number().over(by_surplus)).where(F.col("rank") <= n)
            .select("hour", "rank", "coin", "mentions", "previous_day",
                    (F.col("mentions") - F.col("previous_day") / F.lit(24.0)).alias("surplus")))
