"""Which coins and exchange assets the market jobs follow, and symbol matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.text import whitespace_terms

# Coins the horizon job skips: the stable and staked coins among the first
# thirteen of the coin list.
DEFAULT_WATCHLIST_EXCLUDE = ("usdv-dollar", "tusdx", "staked-aurum")


def current_listing(listings: DataFrame) -> DataFrame:
    """The symbols of the newest exchange listing, with their position in it."""
    newest = listings.agg(F.max_by("body", "fetched_at").alias("body"))
    return (newest.select(F.posexplode(F.from_json("body", schemas.EXCHANGE_INFO)["symbols"]).alias("pos", "s"))
            .select(F.col("pos").cast("int").alias("pos"), "s.*"))


def _tradable(symbol, quote: str = "USDT"):
    """Whether a listing's symbol is quoted in ``quote`` and open to spot and margin trading."""
    return ((symbol["quoteAsset"] == quote) & F.coalesce(symbol["isSpotTradingAllowed"], F.lit(False))
            & F.coalesce(symbol["isMarginTradingAllowed"], F.lit(False)))


def listing_changes(listings: DataFrame, quote: str = "USDT") -> DataFrame:
    """Assets that became tradable ('added') or stopped being so ('removed') from one listing to the next.

    Listings without a symbols array are passed over; the first one gives no rows. The window
    sees one row per listing, and listings are few.
    """
    symbols = F.from_json("body", schemas.EXCHANGE_INFO)["symbols"]
    assets = F.array_distinct(F.transform(
        F.filter("symbols", lambda s: _tradable(s, quote) & s["baseAsset"].isNotNull()), lambda s: s["baseAsset"]))
    order = Window.orderBy("fetched_at")
    pairs = (listings.select("fetched_at", symbols.alias("symbols")).where("symbols is not null")
             .select("fetched_at", assets.alias("now")).withColumn("before", F.lag("now").over(order))
             .where("before is not null"))

    def changed(a: str, b: str, kind: str):
        return F.transform(F.array_except(a, b), lambda x: F.struct(x.alias("base_asset"), F.lit(kind).alias("change")))

    return pairs.select("fetched_at", F.explode(F.concat(changed("now", "before", "added"),
                                                         changed("before", "now", "removed"))).alias("c")) \
        .select("fetched_at", "c.*")


def listed_assets(listings: DataFrame, quote: str = "USDT") -> DataFrame:
    """Base assets quoted in ``quote`` that allow spot and margin trading, by position."""
    return (current_listing(listings)
            .where((F.col("quoteAsset") == quote)
                   & F.coalesce(F.col("isSpotTradingAllowed"), F.lit(False))
                   & F.coalesce(F.col("isMarginTradingAllowed"), F.lit(False)))
            .select("pos", F.col("baseAsset").alias("base_asset")))


def exclude_stablecoins(assets: DataFrame, col: str = "base_asset") -> DataFrame:
    """Drop 'DAI' and any ticker containing 'USD', case-sensitively."""
    t = F.col(col)
    return assets.where(t.isNull() | ((t != "DAI") & ~t.contains("USD")))


def candle_universe(listings: DataFrame, n: int = 50, quote: str = "USDT") -> DataFrame:
    """The first n listed assets by position, then without stablecoins."""
    first = listed_assets(listings, quote).orderBy("pos").limit(n)
    return exclude_stablecoins(first)


def watchlist(coins: DataFrame, head: int = 13,
              exclude: tuple[str, ...] | list[str] = DEFAULT_WATCHLIST_EXCLUDE) -> DataFrame:
    """The first ``head`` coins in file order, minus the excluded ids."""
    first = coins.orderBy("pos").limit(head)
    return first.where(~F.col("id").isin(list(exclude))).select("pos", "id", "symbol", "name")


def reconcile_symbols(coins: DataFrame, listings: DataFrame) -> DataFrame:
    """Match coin symbols to base assets as is, or with the 1M or 1000 prefix.

    Only the coin side is upper-cased. Candidate keys are exploded and joined
    by equality against the distinct assets of the newest listing.
    """
    assets = current_listing(listings).select(F.col("baseAsset").alias("base_asset")).distinct()
    s = F.upper(F.col("symbol"))
    keys = coins.select("id", "symbol", F.explode(F.array(
        F.struct(s.alias("key"), F.lit("plain").alias("kind")),
        F.struct(F.concat(F.lit("1M"), s).alias("key"), F.lit("1M").alias("kind")),
        F.struct(F.concat(F.lit("1000"), s).alias("key"), F.lit("1000").alias("kind")))).alias("k"))
    keys = keys.select("id", "symbol", "k.key", "k.kind")
    return (keys.join(assets, keys["key"] == assets["base_asset"], "inner")
            .select("id", "symbol", "base_asset", "kind"))


def coin_terms(coins: DataFrame) -> DataFrame:
    """Upper-case ticker and name of each coin, as match keys for single words."""
    return (coins.select("id", F.explode(F.array_distinct(F.array(F.upper("symbol"), F.upper("name")))).alias("key"))
            .where(F.col("key").isNotNull()))


def resolve_terms(texts: DataFrame, coins: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct (term, coin id) where a whitespace-separated term equals a ticker or name.

    Terms are matched first (broadcast hash join on the upper-case term) and
    deduplicated afterwards, so only matching terms are shuffled.
    """
    terms = texts.select(F.explode(whitespace_terms(F.col(text_col))).alias("term"))
    keys = coin_terms(coins)
    return (terms.join(keys, F.upper(terms["term"]) == keys["key"], "inner")
            .select("term", "id").distinct())


def with_coin_names(latest: DataFrame, coins: DataFrame) -> DataFrame:
    """Attach the display name of the coin whose id equals ``id`` (null when none)."""
    names = coins.select("id", "name")
    return latest.join(names, "id", "left")


def build_coin_list(coins: DataFrame, n: int = 100) -> DataFrame:
    """The top n coins by market-cap rank (nulls last, ties by pos), renumbered from 0."""
    order = [F.col("market_cap_rank").asc_nulls_last(), F.col("pos").asc()]
    top = coins.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select((F.row_number().over(w) - 1).cast("int").alias("pos"),
                      "id", "symbol", "name", F.col("market_cap_rank").cast("int").alias("market_cap_rank"))
