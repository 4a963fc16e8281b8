"""Property tests: Spark operators against plain-Python brute force on generated input."""

import math

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.small import COINS, coins_df
from tickertide.functions.numbers import decimal_or_null
from tickertide.operators import mentions

# Pieces the generated (made-up) tweets are built from: coin names and
# symbols in several cases, tags glued to words, accents, other scripts,
# emoji and punctuation.
PIECES = ["bitcoin", "Bitcoin Cash", "WETH", "weth", "#weth", "#BTC", "#btc_2", "#btcé", "buy#eth!",
          "tron", "TRON", "strong", "daily", "dai", "#Dai", "sol", "#sol", "pepe", "#PEPE", "#", "##eth",
          "é", "É", "ΣΑΣ", "σας", "Дай", "日本", "🚀", "_", "!", "\n", "\t", " ", "  ", "#日本", "#ΣΑΣ",
          "Ether", "eum", "bridged", "#bridgedweth", "#Bridged", "cash", "#tether", "usdt", "#usdt"]

TAG = regex.compile(r"#[\p{L}\p{N}_]+")


def brute_mentions(text: str) -> set[str]:
    owners_tag, owners_name = {}, {}
    for pos, _, sym, name, _ in sorted(COINS):
        owners_name[name.lower()] = name
        owners_tag["#" + sym.lower()] = name
        owners_tag["#" + name.lower()] = name
    found = {owners_tag[t.lower()] for t in TAG.findall(text) if t.lower() in owners_tag}
    lc = text.lower()
    found |= {coin for alias, coin in owners_name.items() if alias in lc}
    return found


texts = st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=8).map("".join), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_mentions_match_brute_force(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id int, text string")
    coins = coins_df(spark)
    got = {}
    for r in mentions.coin_mentions(df, coins).select("id", "coin").collect():
        got.setdefault(r.id, set()).add(r.coin)
    for i, t in enumerate(batch):
        assert got.get(i, set()) == brute_mentions(t), t
    tags = {(r.id, r.coin) for r in mentions.hashtag_mentions(df, coins).collect()}
    names = {(r.id, r.coin) for r in mentions.name_mentions(df, coins).collect()}
    both = {(r.id, r.coin) for r in mentions.coin_mentions(df, coins).collect()}
    assert both == tags | names


numeric_texts = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.from_regex(r"\A[+-]?([0-9]{1,5}\.?[0-9]{0,4}|\.[0-9]{1,4})([eE][+-]?[0-9]{1,3})?\Z"),
    st.sampled_from(["\u0660", "\uff11", "1\u0660"]),
    st.sampled_from(["n/a", "", " 1", "1 ", "NaN", "Infinity", "-inf", "1e400", "0x10", "1_000", "+.5", "5.", "."]))


def python_decimal(s: str):
    # JSON numbers use ASCII digits only.
    if not regex.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numeric_texts, min_size=1, max_size=40))
def test_decimal_parsing(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", decimal_or_null(F.col("s")).alias("v")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_decimal(v), v


def test_results_do_not_depend_on_shuffle_partitions(spark):
    from tests.conftest import tables
    from tests.frames import spark_rows
    from tests.jobs import job
    folder = tables("sf0.001")
    names = ["coin_leaderboard", "last_candles", "producer_restarts", "market_tiles", "candle_gaps",
             "top_hashtags", "tf_idf_weights"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append({name: spark_rows(job(name)(spark, folder))[1] for name in names})
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
