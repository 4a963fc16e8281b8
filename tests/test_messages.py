"""Decoding of tweet and change messages, including malformed ones (made-up payloads)."""

from pyspark.sql import functions as F

from tests.small import messages_df
from tickertide.operators import candles, charts, messages
from tickertide.operators.latest import ARRIVAL_ORDER, latest_by_key


def test_tweet_fields_and_bad_json(spark):
    df = messages_df(spark, [
        '{"tweet_id": 7, "time": "2024-01-01T00:00:07", "tweet_text": "hi\\n"}',
        '{"tweet_id": "8", "time": "2024-01-01 00:00:08", "tweet_text": ""}',
        "nope",
        '{"tweet_id": 9, "tweet_text": null}',
        '{"tweet_id": 10, "time": "2024-01-01T00:00:10.123456", "tweet_te',
    ])
    rows = {r.offset: r for r in messages.parse_tweets(df).collect()}
    assert rows[0].tweet_id == "7" and rows[0].text == "hi\n"
    assert str(rows[0].event_time) == "2024-01-01 00:00:07"
    assert rows[1].tweet_id == "8" and rows[1].text == "" and str(rows[1].event_time) == "2024-01-01 00:00:08"
    assert rows[2].tweet_id is None and rows[2].text is None
    assert rows[4].tweet_id is None
    q = {r.offset: r.reason for r in messages.tweet_quarantine(df).collect()}
    assert q == {2: "bad_json", 3: "no_text", 4: "bad_json"}


def test_flat_changes_latest_in_arrival_order(spark):
    df = messages_df(spark, [
        '{"id": "BTC", "change": 1.5}', '{"id": "ETH", "change": -2.0}', '{"id": "BTC", "change": 0.5}',
        '{"id": "BTC", "change": null}', '{"id": null, "change": 3.0}',
        '{"id": "BTC", "change": {"token": "x"}}', '{"id": "BTC", "change": NaN}',
        '{"id": "BTC", "change": "n/a"}'])
    valid = messages.valid_flat_changes(messages.parse_flat_changes(df))
    latest = latest_by_key(valid, "id", ARRIVAL_ORDER, ["change"]).collect()
    assert {r.id: r.change for r in latest} == {"BTC": 0.5, "ETH": -2.0}


def test_numeric_strings_count_as_changes(spark):
    df = messages_df(spark, ['{"id": "A", "change": "-1.25"}', '{"id": "B", "change": " 1"}',
                             '{"id": "C", "change": "1e2"}', '{"id": "D", "change": "Infinity"}'])
    got = {r.id: r.change for r in messages.parse_flat_changes(df).collect()}
    assert got == {"A": -1.25, "B": None, "C": 100.0, "D": None}


def test_nested_shapes(spark):
    df = messages_df(spark, ['{"id": "a", "change": 1.0}', '{"id": "b", "change": {"token": "b"}}',
                             '{"id": "c", "change": {"token": "c", "change_percent_five_min": 2.5}}'])
    rows = {r.id: r for r in messages.parse_nested_changes(df).collect()}
    assert rows["a"].change_present is False
    assert rows["b"].change_present and rows["b"].change_percent_five_min is None
    assert rows["c"].change_percent_five_min == 2.5
    kinds = {r.id: r.shape for r in messages.classify_changes(df).collect()}
    assert kinds == {"a": "flat", "b": "nested", "c": "nested"}
    df = messages_df(spark, ['{"id": "a", "change": {"token": 1, "token": 2}}', '{"id": "b", "change": "{}"}', '{"id": "c"}',
                             '{"id": "d", "change": NaN}', '{"change": 1}', '{"id": "e", "change": null}', "[]",
                             '{"id": "f", "change": true}', '{"id": "g", "change": "2e1"}'])
    reasons = [r.reason for r in messages.change_reasons(df).orderBy("offset").collect()]
    assert reasons == ["nested", "not_numeric", "no_change", "not_numeric", "no_id", "no_change", "bad_json", "not_numeric", "flat"]
    assert [r.change_present for r in messages.parse_nested_changes(df).orderBy("offset").collect()] == [True] + [False] * 8


def test_fill_missing_keeps_other_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-1.5,), (float("inf"),)], "x double")
    got = [r.x for r in messages.fill_missing(df, ["x"]).collect()]
    assert got == [0.0, 0.0, -1.5, float("inf")]


def test_duplicates_collapse(spark):
    df = messages_df(spark, ['{"id": "A", "change": 1}'] * 2)
    twice = df.unionByName(df)
    assert messages.distinct_messages(twice).count() == 2
    assert twice.select(F.count("*")).first()[0] == 4


def test_nan_object_is_json_but_arrays_are_not(spark):
    # Made-up payloads: a bare NaN inside an object, an array and a JSON scalar.
    df = messages_df(spark, ['{"id": "A", "change": NaN}', '[1, 2]', '"x"', '{"id": "B", "change": "n/a"}',
                             '{"id": "C"}', '{"id": null, "change": 1}', '{"id": "D", "change": 2}',
                             '{"id": "E", "change": {"token": "e"}}'])
    got = {r.offset: r.reason for r in messages.change_reasons(df).collect()}
    assert got == {0: "not_numeric", 1: "bad_json", 2: "bad_json", 3: "not_numeric", 4: "no_change",
                   5: "no_id", 6: "flat", 7: "nested"}
    tweets = messages_df(spark, ['[{"tweet_text": "x"}]', '{"tweet_id": 1, "tweet_text": "a", "x": NaN}'])
    q = {r.offset: r.reason for r in messages.tweet_quarantine(tweets).collect()}
    assert q == {0: "bad_json"}


def test_newest_nested_change_keeps_its_nulls(spark):
    from tickertide import schemas
    df = messages_df(spark, [
        '{"id": "a", "change": {"token": "a", "change_percent_five_min": 1.0, "change_percent_one_hour": 3.0}}',
        '{"id": "a", "change": {"token": "a", "change_percent_five_min": 2.0, "change_percent_one_hour": null}}',
        '{"id": "a", "change": 5.0}'])
    valid = messages.valid_nested_changes(messages.parse_nested_changes(df))
    r = latest_by_key(valid, "id", ARRIVAL_ORDER, ["token", *schemas.HORIZONS]).first()
    assert (r.change_percent_five_min, r.change_percent_one_hour) == (2.0, None)


def test_only_json_objects_with_the_right_types_count(spark):
    # Made-up payloads: wrong types, Python dictionaries, text after the object, empty values.
    df = messages_df(spark, [
        '{"tweet_id": true, "time": 5, "tweet_text": "a"}', '{"tweet_id": 1, "tweet_text": 12}',
        "{'tweet_id': 1, 'tweet_text': 'a'}", '{"tweet_id": 1, "tweet_text": "a"} b', "", "  ", "[]", None,
        '{"tweet_id": 1, "time": "2024-01-01T00:00:07\\n", "tweet_text": "a"}'])
    rows = {r.offset: (r.tweet_id, r.time, r.text) for r in messages.parse_tweets(df).collect()}
    assert rows[0] == (None, None, "a") and rows[1] == ("1", None, None)
    assert all(rows[i] == (None, None, None) for i in range(2, 8))
    assert {r.offset: r.event_time for r in messages.parse_tweets(df).collect()}[8] is None
    reasons = {r.offset: r.reason for r in messages.tweet_quarantine(df).collect()}
    assert reasons == {1: "no_text"} | dict.fromkeys(range(2, 8), "bad_json")


def test_change_ids_and_tokens_must_be_strings(spark):
    df = messages_df(spark, ['{"id": 5, "change": 1}', '{"id": "a", "change": {"token": 7}}',
                             '{"id": "b", "change": "1.5\\n"}', "{'id': 'c', 'change': 1}"])
    assert [(r.id, r.change) for r in messages.parse_flat_changes(df).orderBy("offset").collect()] == \
        [(None, 1.0), ("a", None), ("b", None), (None, None)]
    nested = messages.parse_nested_changes(df).orderBy("offset").collect()
    assert nested[1].change_present and nested[1].token is None


def test_text_behind_a_value_is_not_json(spark):
    # Whole values, then the same with something behind them, also such that closes or continues the parser's array.
    tails = ["", " \n", "] tail", "],[3", ",{}", "}", " x", ',{"end_of_text":1}]']
    df = messages_df(spark, [b + t for t in tails for b in ('{"tweet_id":1,"tweet_text":"x"}', '{"id":"A","change":2}')])
    assert [r.text for r in messages.parse_tweets(df).orderBy("offset").collect()] == ["x", None] * 2 + [None] * 12
    assert [r.change for r in messages.parse_flat_changes(df).orderBy("offset").collect()] == [None, 2.0] * 2 + [None] * 12
    assert messages.valid_nested_changes(messages.parse_nested_changes(df)).count() == 0
    bodies = spark.createDataFrame([("AUSDT", "2024-01-01", '[[0,"1","2","0","1"]]' + t) for t in tails],
                                   "pair string, fetched_at string, body string")
    assert candles.explode_candles(bodies).count() == 2
    bodies = spark.createDataFrame([("a", "2024-01-01", '{"prices":[[0,1.5]]}' + t) for t in tails],
                                   "id string, fetched_at string, body string")
    assert charts.explode_price_chart(bodies).count() == 2


def test_filters_do_not_repeat_the_decoding(spark):
    df = messages_df(spark, ['{"id":"A","change":2}'])
    valid = messages.valid_flat_changes(messages.parse_flat_changes(df)).where("change > 1 and id != 'B'")
    nested = messages.valid_nested_changes(messages.parse_nested_changes(df))
    for frame in (valid, nested, messages.scoreable_tweets(df)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
