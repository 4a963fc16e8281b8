"""Streams over landed files equal the batch results, across restarts and replays."""

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import small
from tests.conftest import tables
from tests.frames import diff, spark_rows
from tickertide.models import sentiment
from tickertide.operators import mentions, messages
from tickertide.operators.latest import ARRIVAL_ORDER, latest_by_key
from tickertide.streaming import archive, changes, leaderboard, tweets
from tickertide.streaming.runner import message_stream, run, table_stream

SCALE = "sf0.001"


def _chunks(src: str, dst: str, n: int) -> list[str]:
    """Split a landed table into n files by row position, written one after another."""
    table = pq.read_table(src)
    size = -(-table.num_rows // n)
    os.makedirs(dst, exist_ok=True)
    paths = []
    for i in range(n):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def _staged(src: str, tmp_path, n: int, first: int):
    """Stage the first chunks in the stream folder and keep the rest aside."""
    chunks = _chunks(src, str(tmp_path / "all"), n)
    live = tmp_path / "live"
    live.mkdir()
    for p in chunks[:first]:
        os.link(p, live / os.path.basename(p))

    def add_rest():
        for p in chunks[first:]:
            os.link(p, live / os.path.basename(p))
    return str(live), add_rest


def test_flat_upsert_survives_restart(spark, tmp_path):
    src = os.path.join(tables(SCALE), "change_stream.parquet")
    live, add_rest = _staged(src, tmp_path, 4, 2)
    table, ck = str(tmp_path / "latest"), str(tmp_path / "ck")
    run([changes.start_flat_upsert(message_stream(spark, live, max_files_per_trigger=1), table, ck)])
    add_rest()
    run([changes.start_flat_upsert(message_stream(spark, live, max_files_per_trigger=1), table, ck)])
    versions = changes.PartTable(spark, table, changes.FLAT_TABLE).state()
    run([changes.start_flat_upsert(message_stream(spark, live, max_files_per_trigger=1), table, ck)])
    assert changes.PartTable(spark, table, changes.FLAT_TABLE).state() == versions
    got = changes.read_table(spark, table, changes.FLAT_TABLE).select("id", "change", "offset", "partition")
    batch = latest_by_key(messages.valid_flat_changes(messages.parse_flat_changes(spark.read.parquet(src))),
                          "id", ARRIVAL_ORDER, ["change"]).select("id", "change", "offset", "partition")
    assert diff(spark_rows(got)[1], spark_rows(batch)[1]) == []
    tiles = changes.current_tiles(spark, table)
    assert tiles.count() == batch.where("id <> ''").count()


def test_running_counts_dedup_across_batches(spark, tmp_path):
    src = os.path.join(tables(SCALE), "tweet_stream.parquet")
    live, add_rest = _staged(src, tmp_path, 5, 5)
    coins = spark.read.parquet(os.path.join(tables(SCALE), "coins.parquet"))
    table, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    run([tweets.start_running_counts(message_stream(spark, live, max_files_per_trigger=1), coins, table, ck)])
    got = tweets.read_running_counts(spark, table)
    texts = messages.distinct_messages(
        messages.decode_tweets(spark.read.parquet(src)).where(F.col("tweet_text").isNotNull())
        .select("partition", "offset", F.col("tweet_text").alias("text")))
    batch = mentions.coin_mentions(texts, coins).groupBy("coin").agg(F.count("*").alias("tweets"))
    assert diff(spark_rows(got)[1], spark_rows(batch)[1]) == []


def test_scoring_stream_exactly_once(spark, tmp_path):
    src = os.path.join(tables(SCALE), "tweet_stream.parquet")
    live, add_rest = _staged(src, tmp_path, 3, 1)
    rows = [(i, "moon pump" if i % 3 else "dump crash", 1 if i % 3 else 0) for i in range(30)]
    model = sentiment.fit_sentiment(spark.createDataFrame(rows, "line_no long, text string, sentiment int"))
    model_path = str(tmp_path / "model")
    sentiment.save_model(model, model_path)
    scored, rejected, ck = str(tmp_path / "scored"), str(tmp_path / "rejected"), str(tmp_path / "ck")
    run(tweets.start_scoring(message_stream(spark, live, max_files_per_trigger=1), model_path, scored, rejected, ck))
    add_rest()
    run(tweets.start_scoring(message_stream(spark, live, max_files_per_trigger=1), model_path, scored, rejected, ck))
    out = spark.read.parquet(scored)
    bad = spark.read.parquet(rejected)
    all_msgs = spark.read.parquet(src).select("partition", "offset").distinct()
    assert out.count() == out.select("partition", "offset").distinct().count()
    assert out.count() + bad.count() == all_msgs.count()
    assert out.where(F.col("prediction").isNull()).count() == 0


def test_archive_reads_the_same_before_and_after_merging(spark, tmp_path):
    src = os.path.join(tables("sf0.01"), "tweet_stream.parquet")
    live, add_rest = _staged(src, tmp_path, 4, 3)
    path, ck = str(tmp_path / "archive"), str(tmp_path / "ck")

    def archived():
        """Run the stream over what there is; the archive has to hold exactly those messages."""
        run([archive.start_archive(message_stream(spark, live, max_files_per_trigger=1), path, ck)])
        same()

    def same():
        want = messages.distinct_messages(messages.decode_tweets(spark.read.parquet(live))).select(*archive.COLUMNS)
        assert diff(spark_rows(archive.read_archive(spark, path))[1], spark_rows(want)[1]) == []

    archived()
    first = archive.merge_closed_days(spark, path).orderBy("day").collect()
    assert len(first) > 1 and [r.closed for r in first] == [True] * (len(first) - 1) + [False]
    assert all(r.files_after == (1 if r.closed else r.files_before) for r in first) and first[0].files_before > 1
    same()
    again = archive.merge_closed_days(spark, path).orderBy("day").collect()
    assert [(r.day, r.messages, r.files_before, r.files_after) for r in again] == \
        [(r.day, r.messages, r.files_after, r.files_after) for r in first]
    add_rest()
    archived()  # the stream goes on, also with late messages of merged days
    _forget_last_commit(ck)
    archived()
    last = archive.merge_closed_days(spark, path, file_bytes=50_000).collect()
    assert sum(r.messages for r in last) == archive.read_archive(spark, path).count()
    same()


def test_live_leaderboard_counts_every_row(spark, tmp_path):
    src = os.path.join(tables(SCALE), "scored_tweets.parquet")
    live, add_rest = _staged(src, tmp_path, 5, 2)
    coins = spark.read.parquet(os.path.join(tables(SCALE), "coins.parquet"))
    counts, board, ck = str(tmp_path / "counts"), str(tmp_path / "board"), str(tmp_path / "ck")
    run([leaderboard.start_live_leaderboard(table_stream(spark, live, "scored_tweets", 1), coins, counts, board, ck,
                                            compact_every=2)])
    add_rest()
    run([leaderboard.start_live_leaderboard(table_stream(spark, live, "scored_tweets", 1), coins, counts, board, ck,
                                            compact_every=2)])
    got = leaderboard.final_leaderboard(spark, counts)
    batch = leaderboard.rank_windows(
        leaderboard.window_counts(spark.read.parquet(src), coins, "60 seconds", "20 seconds"))
    assert diff(spark_rows(got)[1], spark_rows(batch)[1]) == []
    emitted = leaderboard.current_windows(spark, board)
    assert 0 < emitted.count() == emitted.select("window_start", "rank").distinct().count()
    assert emitted.exceptAll(got).isEmpty()


def test_late_tweets_correct_emitted_windows_once(spark, tmp_path):
    # Made-up scored tweets: (time, text). The second and fourth file reach back to windows that were final.
    files = [[("12:00:05", "#btc"), ("12:05:00", "#btc")], [("12:00:06", "#eth")], [("12:10:00", "#btc")],
             [("12:00:07", "nothing"), ("12:03:00", "#btc")]]
    live = tmp_path / "live"
    live.mkdir()
    paths = [str(tmp_path / name) for name in ("counts", "board", "ck")]
    seen = []
    for n, rows in enumerate(files):
        part = spark.createDataFrame([(str(i), f"2026-05-04T{t}", text, 1.0) for i, (t, text) in enumerate(rows)],
                                     "tweet_id string, time string, text string, prediction double").toArrow()
        pq.write_table(part, str(live / f"part-{n}.parquet"))
        run([leaderboard.start_live_leaderboard(table_stream(spark, str(live), "scored_tweets", 1), small.coins_df(spark), *paths)])
        if n == 1:
            _forget_last_commit(paths[2])
        windows = leaderboard.emitted_windows(spark, paths[1]).groupBy("window_start").agg(F.countDistinct("batch").alias("n"))
        seen.append({f"{r.window_start:%H:%M:%S}": r.n for r in windows.collect()})
    first = {"11:59:20": 1, "11:59:40": 1, "12:00:00": 1}
    corrected = dict.fromkeys(first, 2)
    last = {"12:04:20": 1, "12:04:40": 1, "12:05:00": 1}
    assert seen == [first, corrected, corrected | last, corrected | last | {"12:02:20": 1, "12:02:40": 1, "12:03:00": 1}]
    top = leaderboard.current_windows(spark, paths[1]).where("window_start = '2026-05-04 12:00:00'").orderBy("rank")
    assert [r.coin for r in top.collect()] == ["Bitcoin", "Ethereum"]


def _forget_last_commit(checkpoint: str) -> int:
    """Make the next start re-run the last micro-batch, as after a crash before its commit."""
    commits = sorted(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    last = commits[-1]
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    return last


def test_replayed_upsert_batch_changes_nothing(spark, tmp_path):
    src = os.path.join(tables(SCALE), "change_stream.parquet")
    live, _ = _staged(src, tmp_path, 3, 3)
    table, ck = str(tmp_path / "latest"), str(tmp_path / "ck")
    run([changes.start_flat_upsert(message_stream(spark, live, max_files_per_trigger=1), table, ck)])
    before = spark_rows(changes.read_table(spark, table, changes.FLAT_TABLE))[1]
    versions = changes.PartTable(spark, table, changes.FLAT_TABLE).state()
    _forget_last_commit(ck)
    run([changes.start_flat_upsert(message_stream(spark, live, max_files_per_trigger=1), table, ck)])
    assert changes.PartTable(spark, table, changes.FLAT_TABLE).state() == versions
    assert spark_rows(changes.read_table(spark, table, changes.FLAT_TABLE))[1] == before


def test_live_candle_changes_equal_batch_job(spark, tmp_path):
    from tickertide.operators import universe
    from tickertide.plans import market
    folder = tables("sf0.01")
    src = os.path.join(folder, "kline_responses.parquet")
    live, add_rest = _staged(src, tmp_path, 4, 2)
    uni = universe.candle_universe(spark.read.parquet(os.path.join(folder, "exchange_listings.parquet")))
    table, outbox, ck = str(tmp_path / "latest"), str(tmp_path / "outbox"), str(tmp_path / "ck")
    run([changes.start_live_candle_changes(table_stream(spark, live, "kline_responses", 1), uni, table, outbox, ck)])
    add_rest()
    run([changes.start_live_candle_changes(table_stream(spark, live, "kline_responses", 1), uni, table, outbox, ck)])
    _forget_last_commit(ck)
    run([changes.start_live_candle_changes(table_stream(spark, live, "kline_responses", 1), uni, table, outbox, ck)])
    got = changes.read_table(spark, table, changes.CANDLE_TABLE).select("id", "change")
    want = market.candle_changes(spark, folder)
    assert diff(spark_rows(got)[1], spark_rows(want)[1]) == []
    published = changes.read_published(spark, outbox)
    ids = {r.value for r in published.collect()}
    assert len(ids) == published.count()


def test_nested_upsert_tiles_equal_batch(spark, tmp_path):
    from tickertide.plans import market
    src = os.path.join(tables(SCALE), "change_stream.parquet")
    live, add_rest = _staged(src, tmp_path, 3, 1)
    table, ck = str(tmp_path / "latest"), str(tmp_path / "ck")
    run([changes.start_nested_upsert(message_stream(spark, live, max_files_per_trigger=1), table, ck)])
    add_rest()
    run([changes.start_nested_upsert(message_stream(spark, live, max_files_per_trigger=1), table, ck)])
    got = changes.current_tiles(spark, table, nested=True)
    want = market.nested_market_tiles(spark, tables(SCALE))
    assert diff(spark_rows(got)[1], spark_rows(want)[1]) == []


def test_messages_out_of_time_order_are_neither_lost_nor_repeated(spark, tmp_path):
    # Made-up messages: an hour back in the second batch, copies of earlier ones in the third.
    live = tmp_path / "live"
    live.mkdir()
    for n, (hour, first) in enumerate([("12:00", 0), ("11:00", 5), ("11:30", 8)]):
        part = spark.range(first, first + 5).selectExpr(
            "cast(null as binary) as key",
            "cast(concat('{\"tweet_id\": ', id, ', \"tweet_text\": \"#btc\"}') as binary) as value",
            "'t' as topic", "0 as partition", "id as offset", f"timestamp'2026-05-04 {hour}:00' as timestamp",
            "0 as timestampType").toArrow()
        pq.write_table(part, str(live / f"part-{n}.parquet"))
        os.utime(live / f"part-{n}.parquet", (time.time() + n, time.time() + n))
    stream = lambda: message_stream(spark, str(live), max_files_per_trigger=1)
    run([archive.start_archive(stream(), str(tmp_path / "archive"), str(tmp_path / "ck1"))])
    offsets = [r.offset for r in archive.read_archive(spark, str(tmp_path / "archive")).collect()]
    assert sorted(offsets) == list(range(13))
    coins = spark.createDataFrame([(0, "bitcoin", "btc", "Bitcoin", 1)], "pos int, id string, symbol string, name string, market_cap_rank int")
    run([tweets.start_running_counts(stream(), coins, str(tmp_path / "counts"), str(tmp_path / "ck2"))])
    assert [r.tweets for r in tweets.read_running_counts(spark, str(tmp_path / "counts")).collect()] == [13]
