"""Words that set the tweets about a coin apart from all other tweets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.operators import mentions
from tickertide.operators.corpus import tokenize

# No token is empty, so the empty term can stand for the message itself.
ANY_TERM = ""


def term_messages(tweets: DataFrame, coins: DataFrame) -> DataFrame:
    """In how many messages each term occurs: in all of them (``coin`` is null) and in those about each coin.

    ``tweets`` has one row per message, with ``text``. The term ``ANY_TERM`` counts the messages themselves.
    """
    tokens = F.array_distinct(F.filter("tokens", lambda t: t != ANY_TERM))
    rows = tokenize(tweets).select("text", F.array_append(tokens, F.lit(ANY_TERM)).alias("terms"))
    return (rows.select(F.lit(None).cast("string").alias("coin"), "terms")
            .unionByName(mentions.coin_mentions(rows, coins).select("coin", "terms"))
            .select("coin", F.explode("terms").alias("term"))
            .groupBy("coin", "term").agg(F.count("*").alias("messages")))


def log_likelihood(both: Column, coin: Column, term: Column, total: Column) -> Column:
    """How far a coin and a term are from occurring independently (Dunning's G2).

    The arguments count messages: with both, with the coin, with the term, and all.
    """
    def part(observed: Column, in_row: Column, in_column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed * total / (in_row.cast("double") * in_column))).otherwise(0.0)
    return F.lit(2.0) * (part(both, coin, term) + part(coin - both, coin, total - term)
                         + part(term - both, total - coin, term)
                         + part(total - coin - term + both, total - coin, total - term))


def coin_keywords(counts: DataFrame, coins: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` terms most typical of each coin's messages, ties by term, from the counts of ``term_messages``.

    Terms that mention the coin by themselves and the words of its name say nothing new and are left out.
    """
    everywhere = counts.where(F.col("coin").isNull()).select("term", F.col("messages").alias("d"))
    about = counts.where(F.col("coin").isNotNull())
    sizes = about.where(F.col("term") == ANY_TERM).select("coin", F.col("messages").alias("n"))
    total = everywhere.where(F.col("term") == ANY_TERM).select("d").scalar()
    typical = (about.where(F.col("term") != ANY_TERM).join(everywhere, "term").join(sizes, "coin")
               .withColumn("total", total)
               .where(F.col("messages") * F.col("total") > F.col("n") * F.col("d")))

    names = tokenize(coins.select(F.col("name").alias("coin"), "name"), "name").select("coin", F.explode("tokens").alias("term"))
    terms = typical.select("term", F.col("term").alias("text")).distinct()
    naming = mentions.coin_mentions(terms, coins).select("coin", "term")
    score = log_likelihood(*(F.col(c) for c in ("messages", "n", "d", "total")))
    best = Window.partitionBy("coin").orderBy(F.desc("score"), "term")
    return (typical.join(naming.union(names), ["coin", "term"], "anti").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("coin", "rank", "term", "messages", "score"))
