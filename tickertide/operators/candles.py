"""One-minute candles from landed exchange responses.

A response row holds a JSON array of 12-element candles. Responses for the
same pair overlap in time; a candle (pair, open_time) takes its values from
the newest response. Per-response computations (the fifteen-candle change)
work on the array in place, without exploding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide import schemas
from tickertide.functions.json import json_document, with_decoded
from tickertide.functions.numbers import decimal_or_null, pct_change_scaled_first
from tickertide.functions.times import time_of_millis

# Positions (0-based) inside a candle array.
OPEN_TIME, OPEN, HIGH, LOW, CLOSE = 0, 1, 2, 3, 4
VOLUME, QUOTE_VOLUME, TRADES = 5, 7, 8


def decode_klines(responses: DataFrame) -> DataFrame:
    """Add ``klines``: the body as an array of string arrays, null when it does not parse."""
    return with_decoded(responses, "klines", json_document(F.col("body"), schemas.KLINES))


def _field(candle: Column, i: int) -> Column:
    return F.get(candle, i)


def parse_candles(responses: DataFrame) -> DataFrame:
    """One typed row per candle of each distinct response: pair, fetched_at, seq, open_time, its text, OHLC."""
    resp = responses.select("pair", "fetched_at", "body").dropDuplicates(["pair", "fetched_at"])
    return explode_candles(resp)


def explode_candles(responses: DataFrame) -> DataFrame:
    """Typed candles of every response row, copies included.

    Jobs that keep the newest response per (pair, open_time) use this
    directly: their aggregate collapses copies, so no response is shuffled
    just to remove them.
    """
    exploded = decode_klines(responses.select("pair", "fetched_at", "body")).select(
        "pair", "fetched_at", F.posexplode("klines").alias("seq", "k"))
    open_ms = _field(F.col("k"), OPEN_TIME).try_cast("bigint")
    open_time = time_of_millis(open_ms)
    return exploded.select(
        "pair", "fetched_at", F.col("seq").cast("int").alias("seq"),
        open_time.alias("open_time"),
        F.date_format(open_time, "yyyy-MM-dd HH:mm:ss").alias("open_time_text"),
        decimal_or_null(_field(F.col("k"), OPEN)).alias("open"),
        decimal_or_null(_field(F.col("k"), HIGH)).alias("high"),
        decimal_or_null(_field(F.col("k"), LOW)).alias("low"),
        decimal_or_null(_field(F.col("k"), CLOSE)).alias("close"))


def latest_candles(candles: DataFrame) -> DataFrame:
    """One candle per (pair, open_time), with values from the newest response.

    Repeated responses give identical candles, so this also removes copies.
    """
    newest = F.max_by(F.struct("open", "high", "low", "close"), "fetched_at")
    return (candles.where(F.col("open_time").isNotNull())
            .groupBy("pair", "open_time").agg(newest.alias("c"))
            .select("pair", "open_time", "c.open", "c.high", "c.low", "c.close"))


def last_candles(candles: DataFrame, n: int = 20) -> DataFrame:
    """The n most recent candles per pair, recency 1 for the newest.

    The rank filter plans as a per-partition group limit before the shuffle,
    so a pair with many candles sends only n rows per task.
    """
    w = Window.partitionBy("pair").orderBy(F.col("open_time").desc())
    return (latest_candles(candles)
            .withColumn("recency", F.row_number().over(w).cast("int"))
            .where(F.col("recency") <= n)
            .select("pair", "recency", "open_time", "open", "high", "low", "close"))


def lookback_candles(candles: DataFrame, as_of, interval_s: int = 60, n: int = 20,
                     pairs: list[str] | None = None) -> DataFrame:
    """Candles with end - n*interval_s <= open_time <= end, end = as_of to the second."""
    end = F.date_trunc("second", F.lit(as_of).cast("timestamp"))
    start = end - F.make_dt_interval(secs=F.lit(n * interval_s))
    src = candles if pairs is None else candles.where(F.col("pair").isin(pairs))
    src = src.where(F.col("open_time").between(start, end))
    return latest_candles(src).select("pair", "open_time", "open", "high", "low", "close")


def hourly_candles(candles: DataFrame) -> DataFrame:
    """Hourly open, high, low and close per pair from one-minute candles."""
    latest = latest_candles(candles)
    return (latest.groupBy("pair", F.date_trunc("hour", "open_time").alias("hour"))
            .agg(F.count("*").alias("minutes"),
                 F.min_by("open", "open_time").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "open_time").alias("close")))


def hourly_volume(responses: DataFrame) -> DataFrame:
    """Base and quote volume and trades per pair and hour, each candle taken from its newest response.

    Within one response the last candle of a minute counts. Values that are missing or no
    numbers add nothing, and a sum without any is null.
    """
    k = F.col("k")
    one = (decode_klines(responses.select("pair", "fetched_at", "body"))
           .select("pair", "fetched_at", F.posexplode("klines").alias("seq", "k"))
           .select("pair", time_of_millis(_field(k, OPEN_TIME).try_cast("bigint")).alias("open_time"),
                   F.struct("fetched_at", "seq").alias("place"),
                   F.struct(decimal_or_null(_field(k, VOLUME)).alias("base"),
                            decimal_or_null(_field(k, QUOTE_VOLUME)).alias("quote"),
                            decimal_or_null(_field(k, TRADES)).try_cast("bigint").alias("trades")).alias("v"))
           .where("open_time is not null")
           .groupBy("pair", "open_time").agg(F.max_by("v", "place").alias("v")))
    return (one.groupBy("pair", F.date_trunc("hour", "open_time").alias("hour"))
            .agg(F.count("*").alias("minutes"), F.sum("v.base").alias("base_volume"),
                 F.sum("v.quote").alias("quote_volume"), F.sum("v.trades").alias("trades")))


def day_candles(candles: DataFrame) -> DataFrame:
    """Each pair's candles of a UTC day as one array in time order, with its neighbours' ends.

    A day holds 1,440 one-minute candles at most. ``before`` and ``next_time`` come from the
    pair's days with candles before and after, by a window over these few rows, so a pair with
    a long history is never sorted in one task and nothing is read twice.
    """
    days = (latest_candles(candles)
            .groupBy("pair", F.to_date("open_time").alias("day"))
            .agg(F.array_sort(F.collect_list(F.struct("open_time", "close"))).alias("candles"))
            .withColumn("first_time", F.get("candles", F.lit(0))["open_time"])
            .withColumn("last", F.element_at("candles", -1)))
    by_day = Window.partitionBy("pair").orderBy("day")
    return days.select("pair", "day", "candles", F.lag("last").over(by_day).alias("before"),
                       F.lead("first_time").over(by_day).alias("next_time"))


def minute_returns(candles: DataFrame) -> DataFrame:
    """Log returns between candles of a pair whose open times are exactly 60 s apart."""
    earlier = F.concat(F.array("before"), F.col("candles"))
    steps = F.arrays_zip(F.slice(earlier, 1, F.size("candles")).alias("a"), F.col("candles").alias("b"))
    return (day_candles(candles).select("pair", F.explode(steps).alias("s"))
            .where((F.unix_micros("s.b.open_time") - F.unix_micros("s.a.open_time") == 60_000_000)
                   & (F.col("s.a.close") > 0) & (F.col("s.b.close") > 0))
            .select("pair", F.col("s.b.open_time").alias("open_time"),
                    F.ln(F.col("s.b.close") / F.col("s.a.close")).alias("ret")))


def daily_volatility(candles: DataFrame) -> DataFrame:
    """Per pair and UTC day, the number of one-minute log returns and their sample stddev."""
    return (minute_returns(candles)
            .groupBy("pair", F.to_date("open_time").alias("day"))
            .agg(F.count("*").alias("returns"),
                 F.when(F.count("*") >= 2, F.stddev_samp("ret")).alias("volatility")))


def return_correlation(candles: DataFrame) -> DataFrame:
    """Pearson correlation of one-minute returns for every two pairs that share at least two minutes.

    A minute's returns, one per pair, form one array, so candles are read and shuffled once;
    its combinations go straight into partial sums and only those cross the network. Null
    when the returns of either pair are all equal over the shared minutes.
    """
    minutes = (minute_returns(candles).groupBy("open_time")
               .agg(F.collect_list(F.struct("pair", "ret")).alias("returns"))
               .withColumn("a", F.explode("returns")))
    both = minutes.select("a", F.explode(F.filter("returns", lambda b: b["pair"] > F.col("a.pair"))).alias("b"))
    x, y = F.col("a.ret"), F.col("b.ret")
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    measured = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (both.groupBy(F.col("a.pair").alias("pair_a"), F.col("b.pair").alias("pair_b"))
            .agg(F.count("*").alias("minutes"),
                 F.when(varied & measured.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), measured)))
                 .alias("correlation"))
            .where("minutes >= 2"))


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Missing minutes between consecutive known candles of each pair."""
    times = F.transform("candles", lambda c: c["open_time"])
    later = F.concat(F.slice(times, 2, F.size("candles")), F.array("next_time"))
    steps = day_candles(candles).select(
        "pair", F.explode(F.arrays_zip(times.alias("a"), later.alias("b"))).alias("s"))
    diff = F.unix_micros("s.b") - F.unix_micros("s.a")
    return (steps.where(diff > 60_000_000)
            .select("pair", (F.col("s.a") + F.expr("INTERVAL 60 SECONDS")).alias("gap_start"),
                    F.col("s.b").alias("gap_end"),
                    F.floor(diff / F.lit(60_000_000.0) - 1).cast("bigint").alias("missing")))


def response_change(klines: Column, periods: int = 15, zero_as: float | None = 0.01) -> Column:
    """Percent change of the last close against the close ``periods`` candles earlier.

    Null for fewer than periods+1 candles, a missing close or a zero base. An
    exact zero change becomes ``zero_as`` (unless None).
    """
    n = F.size(klines)
    last = decimal_or_null(F.get(F.try_element_at(klines, F.lit(-1)), CLOSE))
    base = decimal_or_null(F.get(F.try_element_at(klines, F.lit(-(periods + 1))), CLOSE))
    change = F.when(n >= periods + 1, pct_change_scaled_first(last, base))
    if zero_as is not None:
        change = F.when(change == 0, F.lit(zero_as)).otherwise(change)
    return change


def fetch_candle_changes(responses: DataFrame, periods: int = 15) -> DataFrame:
    """For every response that parses, its candle count and fifteen-candle change."""
    dec = decode_klines(responses.select("pair", "fetched_at", "body")).where(F.col("klines").isNotNull())
    out = dec.select("pair", "fetched_at", F.size("klines").cast("int").alias("candles"),
                     response_change(F.col("klines"), periods).alias("change"))
    return out.dropDuplicates(["pair", "fetched_at"])
