"""Market-chart responses: price samples, merged series and horizon changes.

Horizons are sample offsets, not durations: with samples about five minutes
apart, the five-minute base is the previous sample, the fifteen-minute base
three samples back and the one-hour base the first sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.json import json_document, json_number, with_decoded
from tickertide.functions.numbers import decimal_or_null, pct_change_last_first
from tickertide.functions.times import time_of_millis


def decode_prices(responses: DataFrame) -> DataFrame:
    """Add ``prices``: the body's price pairs as text, null when there is no array.

    Only JSON numbers count; strings and other values in a pair become null.
    """
    pairs = json_document(F.col("body"), schemas.PRICE_CHART)["prices"]
    return with_decoded(responses, "prices", F.transform(pairs, lambda pair: F.transform(pair, json_number)))


def parse_price_chart(responses: DataFrame) -> DataFrame:
    """One row per price sample of each distinct response: id, fetched_at, seq, ts and price."""
    resp = responses.select("id", "fetched_at", "body").dropDuplicates(["id", "fetched_at"])
    return explode_price_chart(resp)


def explode_price_chart(responses: DataFrame) -> DataFrame:
    """Price samples of every response row, copies included (merging per (id, ts) collapses them)."""
    exploded = decode_prices(responses.select("id", "fetched_at", "body")).select("id", "fetched_at", F.posexplode("prices").alias("seq", "p"))
    ms = F.get(F.col("p"), 0).try_cast("double").try_cast("bigint")
    return exploded.select("id", "fetched_at", F.col("seq").cast("int").alias("seq"),
                           time_of_millis(ms).alias("ts"),
                           decimal_or_null(F.get(F.col("p"), 1)).alias("price"))


def merged_samples(samples: DataFrame) -> DataFrame:
    """One price per (id, ts): non-null prices, value from the newest response."""
    return (samples.where(F.col("price").isNotNull() & F.col("ts").isNotNull())
            .groupBy("id", "ts").agg(F.max_by("price", "fetched_at").alias("price")))


def price_history(samples: DataFrame, as_of, duration: str = "1 hour",
                  ids: list[str] | None = None) -> DataFrame:
    """Each coin's series with as_of - duration <= ts <= as_of (both ends included)."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {duration}")
    src = samples if ids is None else samples.where(F.col("id").isin(ids))
    src = src.where(F.col("ts").between(start, end))
    return merged_samples(src).select("id", "ts", "price")


def numeric_prices(prices: Column) -> Column:
    """The prices of a response in body order, dropping pairs without a numeric price."""
    return F.filter(F.transform(prices, lambda p: decimal_or_null(F.get(p, 1))),
                    lambda x: x.isNotNull())


def horizon_changes(prices: Column) -> list[Column]:
    """Five-minute, fifteen-minute and one-hour changes from a response's numeric prices."""
    last = F.try_element_at(prices, F.lit(-1))

    def at(i: int) -> Column:
        """The i-th price (1-based; negative counts from the end), null when absent."""
        return F.try_element_at(prices, F.lit(i))
    return [pct_change_last_first(last, at(-2)).alias("change_percent_five_min"),
            pct_change_last_first(last, at(-4)).alias("change_percent_fifteen_min"),
            pct_change_last_first(last, at(1)).alias("change_percent_one_hour")]


def fetch_horizon_changes(responses: DataFrame) -> DataFrame:
    """For every response with a prices array, its sample count and three changes."""
    dec = (decode_prices(responses.select("id", "fetched_at", "body"))
           .where(F.col("prices").isNotNull())
           .select("id", "fetched_at", numeric_prices(F.col("prices")).alias("p")))
    out = dec.select("id", "fetched_at", F.size("p").cast("int").alias("samples"), *horizon_changes(F.col("p")))
    return out.dropDuplicates(["id", "fetched_at"])


def hourly_price_change(samples: DataFrame) -> DataFrame:
    """Per (id, hour of ts): sample count and change from the first to the last price."""
    merged = merged_samples(samples)
    return (merged.groupBy("id", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count("*").alias("samples"),
                 F.min_by("price", "ts").alias("first"),
                 F.max_by("price", "ts").alias("last"))
            .select("id", "hour", "samples",
                    pct_change_last_first(F.col("last"), F.col("first")).alias("price_change")))


def market_values(responses: DataFrame) -> DataFrame:
    """One market value above 0 per (id, ts): that of the newest response, in it the last."""
    pairs = F.transform(json_document(F.col("body"), schemas.MARKET_CAPS)["market_caps"], lambda p: F.transform(p, json_number))
    value = decimal_or_null(F.get(F.col("p"), 1))
    return (with_decoded(responses.select("id", "fetched_at", "body"), "pairs", pairs)
            .select("id", "fetched_at", F.posexplode("pairs").alias("seq", "p"))
            .select("id", "fetched_at", "seq", value.alias("value"),
                    time_of_millis(F.get(F.col("p"), 0).try_cast("double").try_cast("bigint")).alias("ts"))
            .where((F.col("value") > 0) & F.col("ts").isNotNull())
            .groupBy("id", "ts").agg(F.max_by("value", F.struct("fetched_at", "seq")).alias("value")))


def dominance(values: DataFrame) -> DataFrame:
    """Per hour with any value, each coin's latest market value until then and its share of their sum.

    A coin keeps its value through hours without one of its own. Each of its hours is written out up to
    the next one it has, so no window spans all coins but those within an hour.
    """
    hourly = values.groupBy("id", F.date_trunc("hour", "ts").alias("hour")).agg(F.max_by("value", "ts").alias("market_cap"))
    hours = hourly.select("hour").distinct()
    until = F.coalesce(F.lead("hour").over(Window.partitionBy("id").orderBy("hour")), hours.agg(F.max("hour")).scalar() + F.expr("INTERVAL 1 HOUR"))
    held = hourly.withColumn("until", until) \
        .select("id", "market_cap", F.explode(F.sequence("hour", F.col("until") - F.expr("INTERVAL 1 HOUR"),
                                                         F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    hour = Window.partitionBy("hour")
    return held.join(hours, "hour", "semi").select(
        "hour", "id", "market_cap", (F.col("market_cap") / F.sum("market_cap").over(hour)).alias("share"),
        F.row_number().over(hour.orderBy(F.desc("market_cap"), "id")).alias("rank"))


def redundant_coins(samples: DataFrame, coins: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per coin with a price: how far it strays from one dollar, and which earlier coin's price it follows.

    Coins are compared by their last price of each hour, pairs by the hours that both have, two at least.
    ``kind`` is 'stable' within ``tolerance`` of one dollar, else 'follower' within it of the ``nearest``
    earlier coin, else 'own'. Pairs are made of hourly prices only, so their number depends on coins and hours.
    """
    merged = (samples.where(F.col("price").isNotNull() & F.col("ts").isNotNull())
              .groupBy("id", "ts").agg(F.max_by("price", F.struct("fetched_at", "seq")).alias("price")))
    hourly = (merged.where(F.col("price") > 0).groupBy("id", F.date_trunc("hour", "ts").alias("hour"))
              .agg(F.max_by("price", "ts").alias("price")).join(coins.select("pos", "id"), "id"))
    own = hourly.groupBy("pos", "id").agg(F.count("*").alias("hours"), F.max(F.abs(F.col("price") - 1)).alias("from_one"))
    earlier = hourly.select("hour", F.col("pos").alias("other"), F.col("id").alias("other_id"), F.col("price").alias("q"))
    gaps = (hourly.join(earlier, "hour").where(F.col("other") < F.col("pos"))
            .groupBy("pos", "other", "other_id")
            .agg(F.count("*").alias("shared"), F.max(F.abs(F.col("price") - F.col("q")) / F.col("q")).alias("gap"))
            .where(F.col("shared") >= 2))
    nearest = gaps.groupBy("pos").agg(F.min(F.struct("gap", "other", "other_id")).alias("n"))
    kind = (F.when(F.col("from_one") <= tolerance, "stable").when(F.col("n.gap") <= tolerance, "follower").otherwise("own"))
    return own.join(nearest, "pos", "left").select("pos", "id", "hours", "from_one", F.col("n.other_id").alias("nearest"),
                                                   "n.gap", kind.alias("kind"))


def source_agreement(samples: DataFrame, candles: DataFrame, coins: DataFrame, max_age_s: int = 300) -> DataFrame:
    """Per coin with a sample, how far its chart prices are from the closes of its USDT pair, in percent.

    A sample is compared with the latest candle that had ended by then, if that was at most
    ``max_age_s`` seconds before. Both sides meet in stretches of that length, so the work for a
    pair is spread over time and a sample meets the candles of two stretches only.
    """
    merged = (samples.where(F.col("price").isNotNull() & F.col("ts").isNotNull())
              .groupBy("id", "ts").agg(F.max_by("price", F.struct("fetched_at", "seq")).alias("price")))
    closes = (candles.where(F.col("open_time").isNotNull())
              .groupBy("pair", "open_time").agg(F.max_by("close", F.struct("fetched_at", "seq")).alias("close"))
              .where(F.col("close") > 0)
              .select("pair", "close", (F.unix_micros("open_time") + 60_000_000).alias("ended")))
    length = max_age_s * 1_000_000
    stretch = F.floor(F.col("ended") / F.lit(length))
    closes = closes.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    priced = (merged.join(coins.select("pos", "id", F.concat(F.upper("symbol"), F.lit("USDT")).alias("pair")), "id")
              .withColumn("at", F.unix_micros("ts")).withColumn("stretch", F.floor(F.col("at") / F.lit(length))))
    age = priced["at"] - closes["ended"]
    near = (priced.join(closes, (priced["pair"] == closes["pair"]) & (priced["stretch"] == closes["stretch"])
                        & age.between(0, length), "left")
            .groupBy("pos", "id", priced["pair"], "at")
            .agg(F.any_value("price").alias("price"), F.max_by("close", "ended").alias("close")))
    gap = F.abs(F.col("price") - F.col("close")) / F.col("close") * 100
    return near.groupBy("pos", "id", "pair").agg(F.count("*").alias("samples"), F.count("close").alias("compared"),
                                                 F.avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap"))


def coverage(watch: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Per watched coin, its newest usable chart up to ``as_of`` and that chart's age in seconds.

    A chart is usable with four numeric prices, which all horizons need. Coins without one
    keep their row, with nulls.
    """
    end = F.lit(as_of).cast("timestamp")
    newest = (decode_prices(responses.select("id", "fetched_at", "body").where(F.col("fetched_at") <= end))
              .where(F.size(numeric_prices(F.col("prices"))) >= 4)
              .groupBy("id").agg(F.max("fetched_at").alias("newest_chart")))
    age = (F.unix_micros(end) - F.unix_micros("newest_chart")) / F.lit(1e6)
    return watch.join(newest, "id", "left").select("pos", "id", "newest_chart", age.alias("age_s"))
