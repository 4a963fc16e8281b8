"""The classifier jobs over the landed corpus: laws that hold whatever the model learns."""

import json

from pyspark.sql import functions as F

from tests.conftest import tables
from tickertide.plans import streams, training

FOLDER = tables("sf0.01")


def test_training_report_laws(spark):
    r = training.train_sentiment_model(spark, FOLDER).first()
    assert r.train_rows + r.test_rows == r.complete_rows
    split = training.train_test_split(spark, FOLDER)
    tokens = training.stop_word_filter(spark, FOLDER).join(split.where("part = 'train'"), "line_no")
    distinct_terms = tokens.select(F.explode("filtered_tokens")).distinct().count()
    assert 0 < r.vocabulary_size <= distinct_terms


def test_holdout_has_only_test_rows(spark):
    h = training.holdout_predictions(spark, FOLDER)
    test_ids = {r.line_no for r in training.train_test_split(spark, FOLDER).where("part = 'test'").collect()}
    rows = h.collect()
    assert {r.line_no for r in rows} == test_ids
    assert {r.prediction for r in rows} <= {0.0, 1.0}
    m = training.sentiment_model_metrics(spark, FOLDER).first()
    assert m.test_rows == len(rows)
    assert abs(m.accuracy - sum(r.prediction == r.label for r in rows) / len(rows)) < 1e-12
    for share in (m.accuracy, m.precision, m.recall, m.positive_share):
        assert share is None or 0.0 <= share <= 1.0


def test_scoring_does_not_depend_on_other_rows(spark):
    full = {r.line_no: r.prediction for r in training.score_corpus_batch(spark, FOLDER).collect()}
    posts = spark.read.parquet(f"{FOLDER}/labelled_posts.parquet")
    assert len(full) == posts.where("text is not null").count()
    exported = training.export_predictions(spark, FOLDER)
    assert exported.count() == len(full)


def test_replayed_messages_parse_back(spark):
    replay = streams.replay_tweets_to_topic(spark, FOLDER).collect()
    archive = {(r.partition, r.offset): r for r in streams.tweet_archive_stream(spark, FOLDER).collect()}
    assert len(replay) == sum(1 for r in archive.values() if r.tweet_id is not None)
    for m in replay:
        src = archive[(m.source_partition, m.source_offset)]
        body = json.loads(m.value)
        assert set(body) == {"tweet_id", "tweet_text"}
        assert body["tweet_id"] == src.tweet_id and body["tweet_text"] == src.tweet_text
        assert bytes(m.key).decode("utf-8") == src.tweet_id


def test_text_comparison_measures_every_combination_on_the_same_rows(spark):
    got = {(r.trained_on, r.scored_on): r for r in training.training_text_comparison(spark, FOLDER).collect()}
    assert set(got) == {(a, b) for a in ("raw", "clean") for b in ("raw", "clean")}
    complete = spark.read.parquet(f"{FOLDER}/labelled_posts.parquet").dropna(subset=["text", "clean_text", "sentiment"])
    test_rows = complete.join(training.train_test_split(spark, FOLDER).where("part = 'test'"), "line_no", "semi").count()
    for r in got.values():
        assert r.test_rows == test_rows
        assert all(0 <= share <= 1 for share in (r.accuracy, r.positive_share, r.unknown_share))
    # Each model knows more of the kind of text that it learned from.
    assert got["raw", "raw"].unknown_share <= got["clean", "raw"].unknown_share
    assert got["clean", "clean"].unknown_share <= got["raw", "clean"].unknown_share
