"""Record schemas. Every field is nullable: landed JSON may miss any of them."""

from __future__ import annotations

from pyspark.sql import types as T

# A message as a topic reader sees it (the Kafka source's columns).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Tweet payload. Fields whose JSON type matters are read as VARIANT.
TWEET = T.StructType([
    T.StructField("tweet_id", T.VariantType()),
    T.StructField("time", T.VariantType()),
    T.StructField("tweet_text", T.VariantType()),
])

# Flat change payload: a ticker and a scalar change, kept as text and parsed
# to a double afterwards.
FLAT_CHANGE = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("change", T.StringType()),
])

HORIZONS = ("change_percent_five_min", "change_percent_fifteen_min", "change_percent_one_hour")

NESTED_CHANGE_BODY = T.StructType(
    [T.StructField("token", T.VariantType())]
    + [T.StructField(h, T.DoubleType()) for h in HORIZONS])

# Nested change payload: a coin slug and an object of three horizons. A
# scalar in place of the object decodes to a null struct.
NESTED_CHANGE = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("change", NESTED_CHANGE_BODY),
])

# Either change payload, to tell them apart.
ANY_CHANGE = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("change", T.VariantType()),
])

# Candle response body: an array of positional arrays, every element as text.
KLINES = T.ArrayType(T.ArrayType(T.StringType()))

# Market chart response body; only the price pairs are read.
PRICE_CHART = T.StructType([
    T.StructField("prices", T.ArrayType(T.ArrayType(T.VariantType()))),
])

# The same body, read for the market values.
MARKET_CAPS = T.StructType([
    T.StructField("market_caps", T.ArrayType(T.ArrayType(T.VariantType()))),
])

# Exchange listing response body.
EXCHANGE_INFO = T.StructType([
    T.StructField("symbols", T.ArrayType(T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("baseAsset", T.StringType()),
        T.StructField("quoteAsset", T.StringType()),
        T.StructField("isSpotTradingAllowed", T.BooleanType()),
        T.StructField("isMarginTradingAllowed", T.BooleanType()),
    ]))),
])

SCORED_TWEET = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])

COIN = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market_cap_rank", T.IntegerType()),
])

KLINE_RESPONSE = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CHART_RESPONSE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A tweet message as the CSV archive stores it.
ARCHIVED_TWEET = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
])
