"""Tokenizing, term statistics, the split and the classifier (made-up corpora)."""

import math

from pyspark.sql import functions as F

from tickertide.models import sentiment
from tickertide.operators import corpus


def trained(train, folder):
    """A fitted model as the jobs use it: saved and loaded back."""
    path = str(folder / "model")
    sentiment.save_model(sentiment.fit_sentiment(train), path)
    return sentiment.load_model(path)


def test_tokens_keep_inner_empties(spark):
    df = spark.createDataFrame([(1, " A  b\n"), (2, "")], "line_no long, text string")
    got = {r.line_no: r.tokens for r in corpus.tokenize(df).collect()}
    assert got == {1: ["", "a", "", "b"], 2: [""]}


def test_idf_smoothing(spark):
    df = spark.createDataFrame([(1, "x y"), (2, "x"), (3, "x z"), (4, "w")], "line_no long, text string")
    counts = corpus.term_counts(corpus.tokenize(df))
    w = {(r.line_no, r.term): r.idf for r in corpus.tf_idf(counts, corpus.term_document_frequency(counts), 4).collect()}
    assert math.isclose(w[(1, "x")], math.log(5 / 4))


def test_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "line_no")
    a = {r.line_no: r.part for r in corpus.train_test_split(df).collect()}
    b = {r.line_no: r.part for r in corpus.train_test_split(df.repartition(5)).collect()}
    assert a == b
    share = sum(p == "train" for p in a.values()) / len(a)
    assert abs(share - 0.8) < 4 * math.sqrt(0.16 / len(a))


def test_majority_positive_labels_decode(spark, tmp_path):
    rows = [(i, "great moon pump" if i % 4 else "awful dump crash", 1 if i % 4 else 0) for i in range(80)]
    train = spark.createDataFrame(rows, "line_no long, text string, sentiment int")
    index = {r.sentiment: r.label_index for r in corpus.label_index(train).collect()}
    assert index == {1: 0.0, 0: 1.0}
    model = trained(train, tmp_path)
    again = trained(train, tmp_path / "again")
    test = spark.createDataFrame([(1, "great pump"), (2, "awful crash"), (3, ""), (4, "unseen words")],
                                 "line_no long, text string")
    a = {r.line_no: r.prediction for r in sentiment.score(model, test).collect()}
    b = {r.line_no: r.prediction for r in sentiment.score(again, test).collect()}
    assert a == b
    assert a[1] == 1.0 and a[2] == 0.0 and set(a.values()) <= {0.0, 1.0}


def test_null_text_is_not_scored(spark, tmp_path):
    rows = [(i, "good" if i % 2 else "bad", i % 2) for i in range(20)]
    model = trained(spark.createDataFrame(rows, "line_no long, text string, sentiment int"), tmp_path)
    df = spark.createDataFrame([(1, None), (2, "good")], "line_no long, text string")
    assert [r.line_no for r in sentiment.score(model, df).collect()] == [2]


def test_stop_words_ignore_case(spark):
    df = spark.createDataFrame([(1, "The moon is NOT down")], "line_no long, text string")
    out = corpus.remove_stop_words(corpus.tokenize(df)).select(F.col("filtered")).first()[0]
    assert out == ["moon"]


def test_saving_never_replaces_unless_asked(spark, tmp_path):
    import pytest
    rows = [(i, "good" if i % 2 else "bad", i % 2) for i in range(20)]
    model = sentiment.fit_sentiment(spark.createDataFrame(rows, "line_no long, text string, sentiment int"))
    path = str(tmp_path / "model")
    sentiment.save_model(model, path)
    with pytest.raises(Exception):
        sentiment.save_model(model, path)
    sentiment.save_model(model, path, replace=True)
    assert sentiment.load_model(path) is not None


def test_one_text(spark, tmp_path):
    rows = [(i, "moon pump" if i % 2 else "dump crash", i % 2) for i in range(20)]
    model = trained(spark.createDataFrame(rows, "line_no long, text string, sentiment int"), tmp_path)
    assert sentiment.score_text(model, "moon") == 1.0
    assert sentiment.score_text(model, "crash") == 0.0


def test_words_that_a_model_does_not_know(spark, tmp_path):
    rows = [(i, "moon pump" if i % 2 else "dump crash", i % 2) for i in range(20)]
    model = trained(spark.createDataFrame(rows, "line_no long, text string, sentiment int"), tmp_path)
    held_out = spark.createDataFrame([("the moon moon rises", 1), ("crash", 1)], "text string, sentiment int")
    # Without the stop word: moon, moon, rises, crash.
    assert sentiment.text_fit(model, held_out).first() == (2, 0.5, 0.5, 0.25)
    assert sentiment.text_fit(model, held_out.limit(0)).first() == (0, None, None, None)
