"""Indicators, return correlation and trends on made-up series, against their definitions."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickertide.operators import candles, indicators, mentions

START = datetime(2026, 5, 4)


def _by_definition(closes):
    """(ema, wma, rsi) at each close, every value from the whole series so far."""
    out, ema = [], None
    for i, close in enumerate(closes):
        ema = close if i == 0 else 0.2 * close + 0.8 * ema
        last = closes[max(0, i - 44):i + 1]
        wma = sum(w * c for w, c in enumerate(last, 1)) / 1035 if i >= 44 else None
        moves = [0.0] + [b - a for a, b in zip(closes[:i], closes[1:i + 1])]
        rsi = None
        if i >= 14:
            gain, loss = (sum(max(0.0, s * m) for m in moves[1:15]) / 14 for s in (1, -1))
            for m in moves[15:]:
                gain, loss = (13 * gain + max(0.0, m)) / 14, (13 * loss + max(0.0, -m)) / 14
            rsi = 100 * gain / (gain + loss) if gain + loss else None
        out.append((ema, wma, rsi))
    return out


def _candles(spark, series):
    rows = [(pair, START + timedelta(minutes=2 * i), c) for pair, closes in series.items() for i, c in enumerate(closes)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "pair string, open_time timestamp, close double")


def test_indicators_follow_their_definitions(spark):
    draw = random.Random(5)
    series = {"long": [100 + draw.gauss(0, 3) for _ in range(200)], "flat": [7.0] * 60, "one": [3.0],
              "fifteen": [float(i) for i in range(15)], "falling": [float(-i) for i in range(50)]}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)  # so that a pair spans batches
    try:
        got = indicators.technical_indicators(_candles(spark, series | {"none": [None]})).orderBy("pair", "open_time").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == sum(map(len, series.values()))
    for pair, closes in series.items():
        rows = [r for r in got if r.pair == pair]
        assert [r.close for r in rows] == closes and rows[0].open_time == START
        for row, want in zip(rows, _by_definition(closes)):
            assert (row.ema_9, row.wma_45, row.rsi_14) == tuple(v if v is None else pytest.approx(v) for v in want)


def test_indicators_of_no_candles(spark):
    assert indicators.technical_indicators(_candles(spark, {"a": [None]})).count() == 0


def test_return_correlation(spark):
    closes = {"a": [1.0, 2.0, 3.0, 5.0], "twin": [2.0, 4.0, 6.0, 10.0], "still": [4.0] * 4, "short": [1.0, 2.0]}
    rows = [(pair, START, START + timedelta(minutes=i), c) for pair, cs in closes.items() for i, c in enumerate(cs)]
    df = spark.createDataFrame(rows, "pair string, fetched_at timestamp, open_time timestamp, close double") \
        .withColumns({name: F.col("close") for name in ("open", "high", "low")})
    got = {(r.pair_a, r.pair_b): (r.minutes, r.correlation) for r in candles.return_correlation(df).collect()}
    assert got == {("a", "twin"): (3, pytest.approx(1.0)), ("a", "still"): (3, None), ("still", "twin"): (3, None)}


def test_trending_looks_back_exactly_one_day(spark):
    hours = [(0, "a", 24), (1, "a", 24), (25, "a", 2), (25, "b", 1), (25, "c", 1), (26, "a", 1)]
    hourly = spark.createDataFrame(pd.DataFrame(
        [(START + timedelta(hours=h), coin, n) for h, coin, n in hours], columns=["hour", "coin", "mentions"]))
    got = [((r.hour - START).total_seconds() / 3600, r["rank"], r.coin, r.previous_day, r.surplus)
           for r in mentions.trending(hourly, 2).orderBy("hour", "rank").collect()]
    assert got == [(0, 1, "a", 0, 24.0), (1, 1, "a", 24, 23.0), (25, 1, "a", 24, 1.0), (25, 2, "b", 0, 1.0),
                   (26, 1, "a", 2, pytest.approx(1 - 2 / 24))]
