"""CSV round trips, retention and producer runs."""

import random

import pytest

from tickertide.operators.ordered import producer_runs
from tickertide.operators.retention import day_of, expire, expired_flag
from tickertide.sources.parts import PartTable
from tickertide.sources import csv_files


def test_csv_round_trip(spark, tmp_path):
    rows = [(1, 'a, "quoted"\nsecond line', 1), (2, "", 0), (3, None, None), (4, "\ttab ", 1)]
    df = spark.createDataFrame(rows, "line_no long, text string, sentiment int")
    path = str(tmp_path / "csv")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_expiry_boundaries(spark, tmp_path):
    df = spark.createDataFrame([("1", "2024-01-01T00:00:59.999999", "a", 1.0), ("2", "2024-01-01T00:01:00", "b", 0.0),
                                ("3", None, "c", 1.0), ("4", "garbage", "d", 0.0), ("4", "garbage", "d", 0.0)],
                               "tweet_id string, time string, text string, prediction double")
    flags = [r[0] for r in df.select(expired_flag("2024-01-01 00:02:00", "1 minute")).collect()]
    assert flags == [True, False, False, False, False]
    store = PartTable(spark, str(tmp_path / "store"), df.schema)
    store.replace(df.union(df.selectExpr("tweet_id", "replace(time, '01-01T', '01-02T')", "text", "prediction"))
                  .union(df.limit(1).selectExpr("tweet_id", "'2023-12-30T10:00:00'", "text", "prediction")), day_of(), 0)
    days = store.state()[1]
    assert expire(store, "2024-01-01 00:02:00", "1 minute") == {"expired": 2} and store.read().count() == 9
    # Only the day of the cutoff is written again; the one before is gone, the others are where they were.
    now = store.state()[1]
    assert set(days) - set(now) == {"2023-12-30"}
    assert [day for day in now if now[day] != days[day]] == ["2024-01-01"]
    assert expire(store, "2024-01-02 12:00:00", "2 hours") == {"expired": 3}
    assert expire(store, None, "1 minute") == {"expired": 0} and store.read().where("time like '%-%'").isEmpty()


def _brute_runs(rows):
    out = {}
    for part in sorted({p for p, _, _ in rows}):
        seq = sorted((o, t) for p, o, t in rows if p == part)
        run, prev = 0, None
        for o, t in seq:
            if prev is None or t < prev:
                run += 1
                out[(part, run)] = [o, o, 0, t]
            r = out[(part, run)]
            r[1], r[2], r[3] = o, r[2] + 1, max(r[3], t)
            prev = t
    return {k: tuple(v) for k, v in out.items()}


def test_producer_runs_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for part in (0, 1):
        tid = 0
        for off in range(0, 400, rnd.choice([1, 2])):
            tid = 0 if rnd.random() < 0.03 else tid + 1
            rows.append((part, off, tid))
    df = spark.createDataFrame(rows, "partition int, offset long, tid long")
    for block in (7, 64, 1 << 20):
        got = {(r.partition, r.run): (r.first_offset, r.last_offset, r.messages, r.max_tweet_id)
               for r in producer_runs(df, block).collect()}
        assert got == _brute_runs(rows), block


def test_latin1_corpus_keeps_well_formed_lines(spark, tmp_path):
    from pyspark.sql import types as T
    path = tmp_path / "corpus.csv"
    # Made-up corpus lines: a Latin-1 accent, an over-long line and a short one.
    path.write_bytes("cleanText,sentiment\ncaf\xe9 moon,1\ntoo,many,fields\nshort\n".encode("latin-1"))
    schema = T.StructType([T.StructField("cleanText", T.StringType()), T.StructField("sentiment", T.IntegerType())])
    rows = sorted(map(tuple, csv_files.read_latin1_csv(spark, str(path), schema).collect()), key=str)
    assert rows == [("café moon", 1), ("short", None)]


def test_coin_csv_without_pos(spark, tmp_path):
    from tickertide.sources.coins import load_coins
    path = tmp_path / "coins.csv"
    path.write_text("id,symbol,name,market_cap_rank\nbitcoin,btc,Bitcoin,1\nethereum,eth,Ethereum,2\n")
    rows = [(r.pos, r.id) for r in load_coins(spark, str(path)).orderBy("pos").collect()]
    assert rows == [(0, "bitcoin"), (1, "ethereum")]


def test_replay_from_csv(spark, tmp_path):
    import json
    from tickertide.sources.publish import replay_csv
    from tickertide.schemas import ARCHIVED_TWEET
    rows = [(0, 1, "7", "2024-01-01T00:00:00", "gm\nall"), (0, 2, None, None, None), (0, 3, "8", None, None)]
    csv_files.write_csv(spark.createDataFrame(rows, ARCHIVED_TWEET), str(tmp_path / "archive"))
    sent = replay_csv(spark, str(tmp_path / "archive"), str(tmp_path / "topic"))
    got = {bytes(r.key).decode(): json.loads(r.value) for r in spark.read.parquet(str(tmp_path / "topic")).collect()}
    assert got == {"7": {"tweet_id": "7", "tweet_text": "gm\nall"}, "8": {"tweet_id": "8", "tweet_text": None}}
    assert sent.count() == 2


def test_command_line_writes_a_job_result(spark, tmp_path):
    from tests.conftest import tables
    from tickertide.__main__ import main
    out = str(tmp_path / "board")
    assert main(["coin_leaderboard", tables("sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).columns == ["rank", "coin", "positive", "negative", "total"]


@pytest.mark.parametrize("name", ["load", "expire", "_split", "trained_model", "no_such_job"])
def test_command_line_runs_jobs_only(name):
    from tickertide.__main__ import find_job
    with pytest.raises(SystemExit):
        find_job(name)


def test_jobs_count_what_they_reject(spark):
    from tests.conftest import tables
    from tickertide.operators.metrics import observations
    from tickertide.plans import messages
    valid = messages.valid_changes(spark, tables("sf0.001")).collect()
    report = messages.change_rejection_report(spark, tables("sf0.001")).collect()
    assert observations["valid_changes"].get["rejected"] == sum(r.messages for r in report) - len(valid) > 0


def test_text_like_the_null_token_survives_csv(spark, tmp_path):
    from tickertide.sources import csv_files
    df = spark.createDataFrame([("\\N",), ("\\\\N",), (None,), ("N",), ("",), ("a\\N",)], "t string")
    csv_files.write_csv(df, str(tmp_path / "t"))
    back = csv_files.read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(str, (r.t for r in back.collect()))) == sorted(map(str, (r.t for r in df.collect())))
