"""Mention detection and the leaderboard on hand-written tweets."""

from collections import Counter

from pyspark.sql import functions as F

from tests.small import TWEETS, coins_df, scored_df
from tickertide.operators import mentions


def test_mentions_per_tweet(spark):
    found = mentions.coin_mentions(scored_df(spark), coins_df(spark)).select("tweet_id", "coin").collect()
    got = {}
    for r in found:
        got.setdefault(int(r.tweet_id), set()).add(r.coin)
    for i, (_, _, expected) in enumerate(TWEETS):
        assert got.get(i, set()) == expected, i


def test_leaderboard_ties_by_name(spark):
    counts = mentions.sentiment_by_coin(mentions.coin_mentions(scored_df(spark), coins_df(spark)))
    board = [(r.coin, r.positive, r.negative) for r in mentions.top_coins(counts, 5).orderBy("rank").collect()]
    assert board == [("Bitcoin", 2, 1), ("Ethereum", 0, 2), ("Bitcoin Cash", 1, 0),
                     ("Bridged WETH", 1, 0), ("Dai", 0, 1)]


def test_shared_symbol_goes_to_later_coin(spark):
    aliases = {(r.kind, r.alias): r.coin for r in mentions.coin_aliases(coins_df(spark)).collect()}
    assert aliases[("tag", "#weth")] == "Bridged WETH"
    assert aliases[("name", "weth")] == "WETH"
    assert aliases[("name", "bridged weth")] == "Bridged WETH"


def test_upper_casing_text_changes_nothing(spark):
    tweets = scored_df(spark)
    lower = mentions.coin_mentions(tweets, coins_df(spark)).select("tweet_id", "coin").collect()
    upper = mentions.coin_mentions(tweets.withColumn("text", F.upper("text")), coins_df(spark)) \
        .select("tweet_id", "coin").collect()
    assert Counter(map(tuple, lower)) == Counter(map(tuple, upper))


def test_partitioning_does_not_change_counts(spark):
    tweets = scored_df(spark)
    a = mentions.sentiment_by_coin(mentions.coin_mentions(tweets, coins_df(spark))).collect()
    b = mentions.sentiment_by_coin(mentions.coin_mentions(tweets.repartition(7), coins_df(spark))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_pairs_of_coins(spark):
    m = mentions.coin_mentions(scored_df(spark), coins_df(spark))
    pairs = {(r.coin_a, r.coin_b): r.tweets for r in mentions.coin_pairs(m, ["tweet_id"]).collect()}
    assert pairs == {("Ethereum", "Solana"): 1, ("Bitcoin", "Bitcoin Cash"): 1, ("Dai", "TRON"): 1,
                     ("Bridged WETH", "WETH"): 1}


def test_mentions_do_not_depend_on_the_join_that_spark_picks(spark):
    tweets, coins = scored_df(spark), coins_df(spark)
    finders = (mentions.coin_mentions, mentions.hashtag_mentions, mentions.name_mentions)
    find = lambda: [Counter((r.tweet_id, r.coin) for r in f(tweets, coins).collect()) for f in finders]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    small = find()
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert find() == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_rows_and_aliases_count_by_row(spark):
    # Made-up tweets: two aliases of one coin, on a row that is there twice.
    tweets = spark.createDataFrame([("#btc #Bitcoin #BTC",)] * 2, "text string")
    assert [r.coin for r in mentions.hashtag_mentions(tweets, coins_df(spark)).collect()] == ["Bitcoin"] * 2


def test_terms_split_at_unicode_white_space(spark):
    from tickertide.operators import universe
    texts = spark.createDataFrame([("btc eth　Solana\x1fdai",)], "text string")
    got = {(r.term, r.id) for r in universe.resolve_terms(texts, coins_df(spark)).collect()}
    assert got == {("btc", "bitcoin"), ("eth", "ethereum"), ("Solana", "solana"), ("dai", "dai")}


def test_keywords_of_a_coin(spark):
    # Made-up tweets: "halving" comes with Bitcoin only, "up" as often without it.
    from tickertide.operators.keywords import coin_keywords, term_messages
    texts = ["Bitcoin halving up", "#btc Halving halving", "bitcoin! HALVING", "up", "eth up", "down", "", "Ethereum merge"]
    tweets = spark.createDataFrame([(t,) for t in texts], "text string")
    got = coin_keywords(term_messages(tweets, coins_df(spark)), coins_df(spark)).collect()
    assert [(r.rank, r.term, r.messages) for r in got if r.coin == "Bitcoin"] == [(1, "halving", 3)]
    # Expected in each group of the eight messages: 9/8, 15/8, 15/8 and 25/8; observed: 3, 0, 0 and 5.
    import math
    score = next(r.score for r in got if r.coin == "Bitcoin")
    assert math.isclose(score, 2 * (3 * math.log(3 / (9 / 8)) + 5 * math.log(5 / (25 / 8))))
    assert [r.term for r in got if r.coin == "Ethereum"] == ["merge"]
    assert coin_keywords(term_messages(tweets.limit(0), coins_df(spark)), coins_df(spark)).count() == 0
