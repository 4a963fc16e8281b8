"""Small hand-written inputs shared by the unit tests (all invented for the tests)."""

from pyspark.sql import functions as F

from tickertide import schemas

# Ten coins covering shared symbols, overlapping names and substring names.
COINS = [
    (0, "bitcoin", "btc", "Bitcoin", 1), (1, "ethereum", "eth", "Ethereum", 2),
    (2, "tether", "usdt", "Tether", 3), (3, "solana", "sol", "Solana", 4),
    (4, "tron", "trx", "TRON", 5), (5, "weth", "weth", "WETH", 6),
    (6, "bitcoin-cash", "bch", "Bitcoin Cash", 7), (7, "pepe", "pepe", "Pepe", 8),
    (8, "dai", "dai", "Dai", 9), (9, "bridged-weth", "weth", "Bridged WETH", 10),
]

# Made-up tweets: (text, prediction, expected coins).
TWEETS = [
    ("#BTC #btc Bitcoin", 1.0, {"Bitcoin"}),
    ("#eth and #SOL", 0.0, {"Ethereum", "Solana"}),
    ("bitcoin cash rally", 1.0, {"Bitcoin", "Bitcoin Cash"}),
    ("strong daily close", 0.0, {"Dai", "TRON"}),
    ("btc $eth #unknown", 1.0, set()),
    ("#weth", 1.0, {"Bridged WETH", "WETH"}),
    ("#btcé #btc_2", 1.0, set()),
    ("buy#eth!", None, {"Ethereum"}),
    ("#Bitcoin", 0.0, {"Bitcoin"}),
    (None, 1.0, set()),
]


def coins_df(spark):
    return spark.createDataFrame(COINS, schemas.COIN)


def scored_df(spark):
    rows = [(str(i), "2024-01-01T00:00:%02d" % i, t, p) for i, (t, p, _) in enumerate(TWEETS)]
    return spark.createDataFrame(rows, schemas.SCORED_TWEET)


def messages_df(spark, payloads, topic="t", start_ts="2024-01-01 00:00:00"):
    """Messages with the given UTF-8 payloads at offsets 0.. in one partition, one second apart."""
    rows = [(None, None if p is None else p.encode("utf-8"), topic, 0, i, i) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, s int")
    return df.select("key", "value", "topic", "partition", "offset",
                     (F.lit(start_ts).cast("timestamp") + F.make_dt_interval(secs=F.col("s"))).alias("timestamp"),
                     F.lit(0).alias("timestampType"))
