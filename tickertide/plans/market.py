"""Market jobs: candles, market charts, coin universes, change tables and tiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.operators import candles, charts, indicators, universe
from tickertide.operators.tiles import market_tiles as tiles_from, percent_label, to_payload
from tickertide.plans.common import computed, load
from tickertide.plans.messages import latest_flat_changes, latest_nested_changes
from tickertide.session import run_dir
from tickertide.sources import csv_files
from tickertide.sources import publish


def parse_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per candle of every landed candle response."""
    return candles.parse_candles(load(spark, tables_dir, "kline_responses"))


def parse_price_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per price sample of every landed market-chart response."""
    return charts.parse_price_chart(load(spark, tables_dir, "chart_responses"))


def listed_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USDT-quoted assets open to spot and margin trading, from the newest listing."""
    return universe.listed_assets(load(spark, tables_dir, "exchange_listings"))


def candle_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifty listed USDT assets, then without stablecoins."""
    return universe.candle_universe(load(spark, tables_dir, "exchange_listings"))


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first thirteen coins in file order minus the excluded ids."""
    return universe.watchlist(load(spark, tables_dir, "coins"))


def _all_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.explode_candles(load(spark, tables_dir, "kline_responses"))


def last_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most recent candles per pair, values from the newest response."""
    return candles.last_candles(_all_candles(spark, tables_dir), 20)


def fetch_candle_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed candle response: candle count and fifteen-candle change."""
    return candles.fetch_candle_changes(load(spark, tables_dir, "kline_responses"))


def fetch_horizon_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed chart response: sample count and three horizon changes."""
    return charts.fetch_horizon_changes(load(spark, tables_dir, "chart_responses"))


def price_history(spark: SparkSession, tables_dir: str, as_of=None, duration: str = "1 hour",
                  ids: list[str] | None = None) -> DataFrame:
    """Each coin's merged price series over the trailing duration.

    Without ``as_of`` the series ends at the newest chart fetch, found by a
    scalar subquery over the same table.
    """
    responses = load(spark, tables_dir, "chart_responses")
    samples = charts.explode_price_chart(responses)
    end = as_of if as_of is not None else responses.agg(F.max("fetched_at")).scalar()
    return charts.price_history(samples, end, duration, ids)


def market_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's market value per hour and its share of all coins' value."""
    return charts.dominance(charts.market_values(load(spark, tables_dir, "chart_responses")))


def redundant_coins(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Coins that are always worth one dollar or follow another coin's price: candidates to leave out of the watchlist."""
    return charts.redundant_coins(charts.explode_price_chart(load(spark, tables_dir, "chart_responses")),
                                  load(spark, tables_dir, "coins"), tolerance)


def price_source_agreement(spark: SparkSession, tables_dir: str, max_age_s: int = 300) -> DataFrame:
    """Per coin, how far chart prices and candle closes are apart, as changes from both end up in one table."""
    return charts.source_agreement(charts.explode_price_chart(load(spark, tables_dir, "chart_responses")),
                                   _all_candles(spark, tables_dir), load(spark, tables_dir, "coins"), max_age_s)


def lookback_candles(spark: SparkSession, tables_dir: str, as_of=None, interval_s: int = 60,
                     n: int = 20, pairs: list[str] | None = None) -> DataFrame:
    """Candles from n intervals before ``as_of`` (default: newest candle fetch) up to it."""
    responses = load(spark, tables_dir, "kline_responses")
    end = as_of if as_of is not None else responses.agg(F.max("fetched_at")).scalar()
    return candles.lookback_candles(candles.explode_candles(responses), end, interval_s, n, pairs)


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLC per pair."""
    return candles.hourly_candles(_all_candles(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base and quote volume and trade count per pair and hour, to weigh price moves by activity."""
    return candles.hourly_volume(load(spark, tables_dir, "kline_responses"))


def watchlist_coverage(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The age of each watchlist coin's newest usable chart at ``as_of`` (default: the newest fetch)."""
    responses = load(spark, tables_dir, "chart_responses")
    end = as_of if as_of is not None else responses.agg(F.max("fetched_at")).scalar()
    return charts.coverage(watchlist(spark, tables_dir), responses, end)


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which assets became tradable or stopped being so from one exchange listing to the next."""
    return universe.listing_changes(load(spark, tables_dir, "exchange_listings"))


def daily_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily standard deviation of one-minute log returns per pair."""
    return candles.daily_volatility(_all_candles(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the one-minute returns of every two pairs move together, to find duplicates."""
    return candles.return_correlation(_all_candles(spark, tables_dir))


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMA, WMA and RSI at every one-minute close of each pair."""
    return indicators.technical_indicators(candles.latest_candles(_all_candles(spark, tables_dir)))


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing one-minute candles between consecutive known candles."""
    return candles.candle_gaps(_all_candles(spark, tables_dir))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that cannot feed a change computation, per pair or coin."""
    k = candles.decode_klines(load(spark, tables_dir, "kline_responses").select("pair", "fetched_at", "body"))
    k = (k.select(F.lit("kline").alias("source"), F.col("pair").alias("subject"), "fetched_at",
                  (F.col("klines").isNull() | (F.size("klines") < 16)).alias("failed")))
    c = charts.decode_prices(load(spark, tables_dir, "chart_responses").select("id", "fetched_at", "body"))
    c = c.select(F.lit("chart").alias("source"), F.col("id").alias("subject"), "fetched_at",
                 (F.col("prices").isNull()
                  | (F.coalesce(F.size(charts.numeric_prices(F.col("prices"))), F.lit(0)) < 4)).alias("failed"))
    both = k.unionByName(c).dropDuplicates(["source", "subject", "fetched_at"])
    return both.groupBy("source", "subject").agg(F.count("*").alias("responses"),
                                                 F.count_if("failed").alias("failed"))


def candle_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per universe ticker, the change from its newest parseable candle response."""
    uni = universe.candle_universe(load(spark, tables_dir, "exchange_listings"))
    pairs = uni.select(F.col("base_asset").alias("id"),
                                         F.concat(F.col("base_asset"), F.lit("USDT")).alias("pair"))
    dec = candles.decode_klines(load(spark, tables_dir, "kline_responses").select("pair", "fetched_at", "body"))
    usable = dec.where(F.col("klines").isNotNull()).join(pairs, "pair", "inner")
    newest = usable.groupBy("id").agg(F.max_by("klines", "fetched_at").alias("klines"))
    return newest.select("id", candles.response_change(F.col("klines")).alias("change"))


def candle_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle changes per listed asset, published as flat change messages."""
    changes = computed(candle_changes(spark, tables_dir), "candle_change_job")
    out = os.path.join(run_dir(spark, "candle_change_job"), "messages")
    publish.publish_json(changes.where(F.col("change").isNotNull()),
                         F.struct("id", "change"), out, key=F.col("id"))
    return changes


def horizon_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist coin, the three changes from its newest chart with a prices array."""
    wl = universe.watchlist(load(spark, tables_dir, "coins")).select("id")
    dec = charts.decode_prices(load(spark, tables_dir, "chart_responses").select("id", "fetched_at", "body"))
    usable = dec.where(F.col("prices").isNotNull()).join(wl, "id", "inner")
    newest = usable.groupBy("id").agg(F.max_by("prices", "fetched_at").alias("prices"))
    p = charts.numeric_prices(F.col("prices"))
    return newest.select("id", F.col("id").alias("token"), *charts.horizon_changes(p))


def horizon_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Horizon changes per watchlist coin, published as nested change messages."""
    changes = computed(horizon_changes(spark, tables_dir), "horizon_change_job")
    out = os.path.join(run_dir(spark, "horizon_change_job"), "messages")
    body = F.struct("id", F.struct("token", *schemas.HORIZONS).alias("change"))
    publish.publish_json(changes, body, out, key=F.col("id"))
    return changes


def reconcile_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin symbols matched to exchange base assets, with the 1M and 1000 prefixes."""
    return universe.reconcile_symbols(load(spark, tables_dir, "coins"),
                                      load(spark, tables_dir, "exchange_listings"))


def build_coin_list(spark: SparkSession, tables_dir: str, n: int = 100, path: str | None = None) -> DataFrame:
    """Write the top-n coin list as CSV with a header and return it as written.

    ``path`` (default: a fresh folder) is where the list lives; an earlier list there is replaced.
    """
    coins = universe.build_coin_list(load(spark, tables_dir, "coins"), n)
    mode = "overwrite" if path else "errorifexists"
    path = path or os.path.join(run_dir(spark, "build_coin_list"), "coins_csv")
    csv_files.write_csv(coins.coalesce(1), path, mode)
    return csv_files.read_csv(spark, path, coins.schema)


def market_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles from the latest flat change per ticker."""
    return tiles_from(latest_flat_changes(spark, tables_dir))


def nested_market_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles from the latest nested change per coin, using the five-minute horizon."""
    latest = latest_nested_changes(spark, tables_dir)
    return tiles_from(latest, "change_percent_five_min")


def with_coin_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest nested changes with the coin display name attached."""
    latest = latest_nested_changes(spark, tables_dir)
    named = universe.with_coin_names(latest, load(spark, tables_dir, "coins"))
    return named.select("id", "name", *schemas.HORIZONS)


def tiles_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market tiles as one row of aligned arrays, ordered by coin."""
    tiles = market_tiles(spark, tables_dir).withColumn("label", percent_label(F.col("change")))
    return to_payload(tiles, [F.col("coin")], {
        "coins": "coin", "changes": "change", "sizes": "size", "colors": "color", "labels": "label"})
