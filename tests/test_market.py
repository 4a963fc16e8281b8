"""Price changes, candles, universes and tiles on hand-written responses (made up)."""

import json

from pyspark.sql import functions as F

from tests.small import coins_df
from tickertide.operators import candles, charts, universe
from tickertide.operators.tiles import market_tiles, percent_label, to_payload


def _chart(spark, prices):
    body = json.dumps({"prices": [[1704067200000 + i * 300000, p] for i, p in enumerate(prices)]})
    return spark.createDataFrame([("c", "2024-01-01 01:00:00", body)], "id string, fetched_at string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def test_horizon_changes_by_position(spark):
    r = charts.fetch_horizon_changes(_chart(spark, [100, 125, 150, 160, 200])).first()
    assert (r.change_percent_five_min, r.change_percent_fifteen_min, r.change_percent_one_hour) == (25.0, 60.0, 100.0)
    r = charts.fetch_horizon_changes(_chart(spark, [100, 150])).first()
    assert (r.change_percent_five_min, r.change_percent_fifteen_min, r.change_percent_one_hour) == (50.0, None, 50.0)
    r = charts.fetch_horizon_changes(_chart(spark, [0, None, 100])).first()
    assert r.samples == 2 and r.change_percent_five_min is None


def _klines(spark, closes, pair="AUSDT"):
    body = json.dumps([[1704067200999 + 60000 * i, "1", "2", "0.5", str(c), "9", 0, "0", 1, "0", "0", "0"]
                       for i, c in enumerate(closes)])
    return spark.createDataFrame([(pair, "2024-01-01 01:00:00", body)], "pair string, fetched_at string, body string") \
        .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def test_candle_change_fifteen_back(spark):
    assert candles.fetch_candle_changes(_klines(spark, range(96, 116))).first().change == 15.0
    assert candles.fetch_candle_changes(_klines(spark, [5] * 16)).first().change == 0.01
    assert candles.fetch_candle_changes(_klines(spark, [5] * 15)).first().change is None
    assert candles.fetch_candle_changes(_klines(spark, [0] + [5] * 15)).first().change is None


def test_open_time_text(spark):
    c = candles.parse_candles(_klines(spark, [1])).first()
    assert c.open_time_text == "2024-01-01 00:00:00"


def test_newest_response_wins_and_gaps(spark):
    old = _klines(spark, [1, 2, 3])
    new = _klines(spark, [7, 8]).withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 MINUTE"))
    parsed = candles.parse_candles(old.unionByName(new))
    closes = [r.close for r in candles.last_candles(parsed, 20).orderBy("open_time").collect()]
    assert closes == [7, 8, 3]
    gapped = _klines(spark, [1]).unionByName(
        _klines(spark, [2]).withColumn("body", F.regexp_replace("body", "1704067200999", "1704067440999"))
        .withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 5 MINUTES")))
    gap = candles.candle_gaps(candles.parse_candles(gapped)).first()
    assert gap.missing == 3


def test_universe_limit_then_exclude(spark):
    symbols = [{"symbol": s + q, "status": "TRADING", "baseAsset": s, "quoteAsset": q,
                "isSpotTradingAllowed": sp, "isMarginTradingAllowed": mg}
               for s, q, sp, mg in [("BTC", "USDT", True, True), ("X", "USDT", True, False),
                                    ("Y", "USDT", False, True), ("Z", "BTC", True, True),
                                    ("DAI", "USDT", True, True), ("TUSD", "USDT", True, True),
                                    ("ETH", "USDT", True, True), ("SOL", "USDT", True, True)]]
    listings = spark.createDataFrame([("2024-01-01 00:00:00", json.dumps({"symbols": symbols}))],
                                     "fetched_at string, body string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    assert [r.base_asset for r in universe.listed_assets(listings).orderBy("pos").collect()] == \
        ["BTC", "DAI", "TUSD", "ETH", "SOL"]
    assert [r.base_asset for r in universe.candle_universe(listings, n=4).orderBy("pos").collect()] == ["BTC", "ETH"]


def test_watchlist_and_symbols(spark):
    coins = coins_df(spark)
    ids = [r.id for r in universe.watchlist(coins, head=4, exclude=["tether"]).orderBy("pos").collect()]
    assert ids == ["bitcoin", "ethereum", "solana"]
    assets = [{"baseAsset": a, "quoteAsset": "USDT"} for a in ["PEPE", "1000PEPE", "1MPEPE", "pepe", "10PEPE"]]
    listings = spark.createDataFrame([("2024-01-01 00:00:00", json.dumps({"symbols": assets}))],
                                     "fetched_at string, body string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    got = {(r.base_asset, r.kind) for r in universe.reconcile_symbols(coins, listings).where("id = 'pepe'").collect()}
    assert got == {("PEPE", "plain"), ("1000PEPE", "1000"), ("1MPEPE", "1M")}


def test_resolve_terms(spark):
    texts = spark.createDataFrame([("btc BITCOIN #btc weth",)], "text string")
    got = {(r.term, r.id) for r in universe.resolve_terms(texts, coins_df(spark)).collect()}
    assert got == {("btc", "bitcoin"), ("BITCOIN", "bitcoin"), ("weth", "weth"), ("weth", "bridged-weth")}


def test_tiles_and_payload(spark):
    latest = spark.createDataFrame([("A", 0.5), ("B", -2.0), ("C", 0.0), ("", 1.0), ("D", 1.005), ("E", -0.025)],
                                   "id string, change double")
    tiles = {r.coin: (r.size, r.color) for r in market_tiles(latest).collect()}
    assert tiles["A"] == (50.0, "green") and tiles["B"] == (-200.0, "red") and tiles["C"] == (0.0, "red")
    assert "" not in tiles
    labels = market_tiles(latest).withColumn("label", percent_label(F.col("change")))
    p = to_payload(labels, [F.col("coin")], {"coins": "coin", "labels": "label"}).first()
    assert p.coins == ["A", "B", "C", "D", "E"]
    assert p.labels == ["0.50%", "-2.00%", "0.00%", "1.01%", "-0.03%"]
    empty = to_payload(labels.where("false"), [F.col("coin")], {"coins": "coin"}).first()
    assert empty.coins == []


def test_gap_across_midnight(spark):
    # Made-up candles at 23:58 and, after a gap, 00:03 the next day.
    late = _klines(spark, [1]).withColumn("body", F.regexp_replace("body", "1704067200999", "1704153480000"))
    early = (_klines(spark, [2]).withColumn("body", F.regexp_replace("body", "1704067200999", "1704153780000"))
             .withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 5 MINUTES")))
    gaps = candles.candle_gaps(candles.parse_candles(late.unionByName(early))).collect()
    assert [(str(g.gap_start), str(g.gap_end), g.missing) for g in gaps] == \
        [("2024-01-01 23:59:00", "2024-01-02 00:03:00", 4)]


def test_odd_bodies_do_not_stop_or_bend_a_job(spark):
    # Made-up responses: text after the array, a time far out of range, a price sent as a string.
    from datetime import datetime

    from tickertide.operators import candles, charts
    now = datetime(2026, 5, 4)
    candle = '["1","2","3","4"]'
    k = spark.createDataFrame([("A", now, f"[[1e30,{candle[1:-1]}],[99999999999999999,{candle[1:-1]}],[0,{candle[1:-1]}]]"),
                               ("B", now, f"[[0,{candle[1:-1]}]] x")], "pair string, fetched_at timestamp, body string")
    assert [(r.pair, r.open_time and r.open_time.year) for r in candles.parse_candles(k).orderBy("seq").collect()] == \
        [("A", None), ("A", None), ("A", 1970)]
    c = spark.createDataFrame([("a", now, '{"prices": [[0, "100"], [1, 5.5], [99999999999999999, 1], [2, null]]}')],
                              "id string, fetched_at timestamp, body string")
    rows = charts.parse_price_chart(c).orderBy("seq").collect()
    assert [r.price for r in rows] == [None, 5.5, 1.0, None] and rows[2].ts is None


def test_labels_of_very_large_changes(spark):
    from pyspark.sql import functions as F

    from tickertide.operators.tiles import percent_label
    df = spark.createDataFrame([(1.005,), (-0.001,), (1e20,), (-1e300,)], "v double")
    labels = [r[0] for r in df.select(percent_label(F.col("v"))).collect()]
    assert labels[:2] == ["1.01%", "-0.00%"] and labels[2] == "100000000000000000000.00%" and labels[3][:2] == "-1"


def test_published_changes_keep_null_horizons(spark):
    from pyspark.sql import functions as F

    from tickertide.sources.publish import as_messages
    df = spark.createDataFrame([("a", None)], "id string, change double")
    assert as_messages(df, F.struct("id", "change")).first().value == '{"id":"a","change":null}'


def test_coin_list_is_replaced_at_its_place(spark, tmp_path):
    from tests.conftest import tables
    from tickertide.plans import market
    path = str(tmp_path / "coins")
    market.build_coin_list(spark, tables("sf0.001"), 20, path)
    assert market.build_coin_list(spark, tables("sf0.001"), 7, path).count() == 7


def test_hourly_volume(spark, tmp_path):
    # Made-up responses that overlap: the newer one's candle counts, and of its two the last.
    from datetime import datetime

    from tickertide.operators import candles
    def candle(ms, volume, quote, trades):
        return f'[{ms},"1","1","1","1",{volume},0,{quote},{trades},"0","0","0"]'
    rows = [("A", datetime(2026, 5, 4, 1), "[" + candle(0, '"5"', '"50"', 3) + "," + candle(60000, '"x"', "null", 2) + "]"),
            ("A", datetime(2026, 5, 4, 2), "[" + candle(0, '"7"', '"70"', 4) + "," + candle(0, '"8"', '"80"', 5) + "]"),
            ("A", datetime(2026, 5, 4, 2), "[" + candle(0, '"7"', '"70"', 4) + "," + candle(0, '"8"', '"80"', 5) + "]"),
            ("B", datetime(2026, 5, 4, 2), "[" + candle(3600000, '"x"', '"y"', '"z"') + "]"), ("B", datetime(2026, 5, 4, 3), "no")]
    df = spark.createDataFrame(rows, "pair string, fetched_at timestamp, body string")
    got = {(r.pair, r.hour.hour): (r.minutes, r.base_volume, r.quote_volume, r.trades)
           for r in candles.hourly_volume(df).collect()}
    assert got == {("A", 0): (2, 8.0, 80.0, 7), ("B", 1): (1, None, None, None)}


def test_listing_changes(spark):
    # Made-up listings; the second has no symbols array and is passed over.
    import json
    from datetime import datetime

    from tickertide.operators.universe import listing_changes
    def listing(*assets):
        return json.dumps({"symbols": [{"baseAsset": a, "quoteAsset": "USDT", "isSpotTradingAllowed": True,
                                        "isMarginTradingAllowed": True} for a in assets]})
    rows = [(datetime(2026, 5, 1), listing("A", "B", "B", None)), (datetime(2026, 5, 2), "{}"),
            (datetime(2026, 5, 3), listing("C", "B")), (datetime(2026, 5, 4), listing("C", "B"))]
    got = listing_changes(spark.createDataFrame(rows, "fetched_at timestamp, body string")).collect()
    assert sorted((r.fetched_at.day, r.base_asset, r.change) for r in got) == [(3, "A", "removed"), (3, "C", "added")]


def test_chart_coverage(spark):
    # Made-up charts: the newest usable one counts, one fetched after the end does not.
    from datetime import datetime

    from tickertide.operators import charts
    good, bad = '{"prices": [[0, 1], [1, 2], [2, 3], [3, 4]]}', '{"prices": [[0, 1]]}'
    rows = [("a", datetime(2026, 5, 4, 1), good), ("a", datetime(2026, 5, 4, 2), bad), ("b", datetime(2026, 5, 4, 2), bad),
            ("a", datetime(2026, 5, 4, 9), good)]
    watch = spark.createDataFrame([(0, "a"), (1, "b")], "pos int, id string")
    got = charts.coverage(watch, spark.createDataFrame(rows, "id string, fetched_at timestamp, body string"),
                          datetime(2026, 5, 4, 3)).orderBy("pos").collect()
    assert [(r.id, r.newest_chart, r.age_s) for r in got] == [("a", datetime(2026, 5, 4, 1), 7200.0), ("b", None, None)]


def test_price_sources_meet_within_five_minutes(spark):
    # Made-up prices: the candle that opens at 0 s has ended at 60 s and counts until 360 s.
    from datetime import datetime

    from tickertide.operators import charts
    at = datetime(2026, 5, 4)
    samples = spark.createDataFrame([("a", at, 0, s, 11.0) for s in (59, 60, 360, 361)] + [("b", at, 0, 60, None), ("c", at, 0, 60, 1.0)],
                                    "id string, fetched_at timestamp, seq int, s long, price double") \
        .withColumn("ts", F.timestamp_seconds("s"))
    candles = spark.createDataFrame([("AUSDT", at, 0, 0, 9.0), ("AUSDT", at, 1, 0, 10.0), ("AUSDT", at, 2, 60, 0.0)],
                                    "pair string, fetched_at timestamp, seq int, s long, close double") \
        .withColumn("open_time", F.timestamp_seconds("s"))
    coins = spark.createDataFrame([(0, "a", "a"), (1, "b", "b"), (2, "c", "c")], "pos int, id string, symbol string")
    got = charts.source_agreement(samples, candles, coins).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [(0, "a", "AUSDT", 4, 2, 10.0, 10.0), (2, "c", "CUSDT", 1, 0, None, None)]
