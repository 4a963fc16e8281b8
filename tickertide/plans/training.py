"""Sentiment corpus and classifier jobs: prepare, split, featurise, train, score."""

from __future__ import annotations

import os
import threading
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.models import sentiment
from tickertide.operators import corpus, metrics
from tickertide.plans.common import computed, load
from tickertide.session import run_dir
from tickertide.sources import csv_files

_models: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "labelled_posts")


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows (line_no, cleaned text, sentiment) with both text and sentiment."""
    return corpus.drop_incomplete(corpus.training_rows(_posts(spark, tables_dir)))


def prepare_training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training table (line_no, cleaned text, sentiment) as CSV; return it read back."""
    rows = corpus.training_rows(_posts(spark, tables_dir))
    path = os.path.join(run_dir(spark, "prepare_training_corpus"), "corpus_csv")
    csv_files.write_csv(rows, path)
    return csv_files.read_csv(spark, path, rows.schema)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with both text and sentiment."""
    return complete_rows(spark, tables_dir)


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment labels numbered by descending frequency."""
    return corpus.label_index(complete_rows(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete row assigned to 'train' (about 80 %) or 'test' by a seeded hash."""
    return corpus.train_test_split(complete_rows(spark, tables_dir)).select("line_no", "part")


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case tokens of each complete row, split at every white-space character."""
    return corpus.tokenize(complete_rows(spark, tables_dir)).select("line_no", "tokens")


def stop_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each complete row without the classifier's English stop words."""
    tokens = corpus.tokenize(complete_rows(spark, tables_dir))
    return corpus.remove_stop_words(tokens).select("line_no", "tokens", F.col("filtered").alias("filtered_tokens"))


def _term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.term_counts(corpus.tokenize(complete_rows(spark, tables_dir)))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: rows containing it and total occurrences."""
    return corpus.term_document_frequency(_term_counts(spark, tables_dir))


def tf_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalised TF-IDF per (row, term) with the smoothed logarithmic IDF."""
    rows = complete_rows(spark, tables_dir)
    n = rows.agg(F.count("*")).scalar()
    counts = corpus.term_counts(corpus.tokenize(rows))
    return corpus.tf_idf(counts, corpus.term_document_frequency(counts), n)


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.train_test_split(complete_rows(spark, tables_dir))


def trained_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                  refit: bool = False) -> tuple[PipelineModel, str]:
    """Fit on the training part, save, and return the saved model as loaded back.

    The loaded model carries no training summary, so nothing of the training
    data travels with it into tasks. A model fitted earlier in this session
    for the same tables is reused unless ``refit`` is set. An earlier model at ``path``
    is replaced.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir)
    with _lock:
        if path is None and key in _models and not refit:
            return sentiment.load_model(_models[key]), _models[key]
        train = _split(spark, tables_dir).where(F.col("part") == "train").select("line_no", "text", "sentiment")
        model = sentiment.fit_sentiment(train)
        target = path or os.path.join(run_dir(spark, "sentiment_model"), "model")
        sentiment.save_model(model, target, replace=path is not None)
        if path is None:
            _models[key] = target
        return sentiment.load_model(target), target


def train_sentiment_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit and save the classifier, list its held-out predictions, report row counts and vocabulary size.

    The model is always fitted anew and saved at ``path`` (default: a fresh folder), replacing
    an earlier one. The predictions for the held-out rows are written beside it, as
    ``<path>_holdout``.
    """
    split = _split(spark, tables_dir)
    model, saved = trained_model(spark, tables_dir, path, refit=True)
    _holdout(spark, tables_dir, model).write.mode("overwrite").parquet(f"{saved}_holdout")
    vocab = sentiment.vocabulary_size(model)
    return split.agg(F.count("*").alias("complete_rows"),
                     F.count_if(F.col("part") == "train").alias("train_rows"),
                     F.count_if(F.col("part") == "test").alias("test_rows"),
                     F.lit(vocab).cast("bigint").alias("vocabulary_size"))


def tune_sentiment_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                         strengths: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1), folds: int = 3) -> DataFrame:
    """Choose the classifier's regularisation by cross-validation, then fit, save and measure the best.

    The greatest mean accuracy wins, the smaller strength on a tie. The chosen model is fitted
    on the whole training part and saved at ``path`` (default: a fresh folder), replacing an
    earlier one. Only its accuracy is measured on the held-out part.
    """
    rows = computed(_split(spark, tables_dir).select("line_no", "text", "sentiment", "part"), "tune_sentiment_model")
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    means = sentiment.cross_validate(train, list(strengths), run_dir(spark, "tune_sentiment_model"), folds)
    best = max(zip(means, strengths), key=lambda found: (found[0], -found[1]))[1]
    target = path or os.path.join(run_dir(spark, "tune_sentiment_model"), "model")
    sentiment.save_model(sentiment.fit_sentiment(train, regularisation=best), target, replace=path is not None)
    holdout = sentiment.accuracy(sentiment.load_model(target), test)
    return spark.createDataFrame(
        [(strength, mean, strength == best, holdout if strength == best else None) for strength, mean in zip(strengths, means)],
        "regularisation double, mean_accuracy double, chosen boolean, holdout_accuracy double")


def training_text_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to learn from raw or cleaned posts: a model of each, measured on both texts of the held-out rows.

    Only rows with both texts take part, so all four measurements are over the same rows.
    ``unknown_share`` is the share of a text's words that the model has never seen.
    """
    texts = {"raw": "text", "clean": "clean_text"}
    posts = corpus.train_test_split(_posts(spark, tables_dir).dropna(subset=[*texts.values(), "sentiment"]))
    rows = computed(posts.select(*texts.values(), "sentiment", "part"), "training_text_comparison")
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    folder = run_dir(spark, "training_text_comparison")
    measured = []
    for learned, column in texts.items():
        path = os.path.join(folder, learned)
        sentiment.save_model(sentiment.fit_sentiment(train.select(F.col(column).alias("text"), "sentiment")), path)
        model = sentiment.load_model(path)
        for scored, other in texts.items():
            held_out = test.select(F.col(other).alias("text"), "sentiment")
            measured.append(sentiment.text_fit(model, held_out).select(
                F.lit(learned).alias("trained_on"), F.lit(scored).alias("scored_on"), "*"))
    return reduce(DataFrame.unionByName, measured)


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with their true label and the saved model's decoded prediction."""
    return _holdout(spark, tables_dir, trained_model(spark, tables_dir)[0])


def _holdout(spark: SparkSession, tables_dir: str, model: PipelineModel) -> DataFrame:
    test = _split(spark, tables_dir).where(F.col("part") == "test").select("line_no", "text", "sentiment")
    scored = sentiment.score(model, test.select("line_no", "text", F.col("sentiment").alias("_label")))
    return scored.select("line_no", "text", F.col("_label").cast("double").alias("label"), "prediction")


def sentiment_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall for the positive label on the held-out rows."""
    h = holdout_predictions(spark, tables_dir)
    pred_pos = F.col("prediction") == 1.0
    label_pos = F.col("label") == 1.0
    return h.agg(
        F.count("*").alias("test_rows"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")), F.nullif(F.count("*"), F.lit(0)))
        .cast("double").alias("accuracy"),
        F.try_divide(F.count_if(pred_pos & label_pos), F.nullif(F.count_if(pred_pos), F.lit(0))).cast("double").alias("precision"),
        F.try_divide(F.count_if(pred_pos & label_pos), F.nullif(F.count_if(label_pos), F.lit(0))).cast("double").alias("recall"),
        F.try_divide(F.count_if(label_pos), F.nullif(F.count("*"), F.lit(0))).cast("double").alias("positive_share"))


def score_corpus_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row with raw text using the saved model; rows scored are counted."""
    model, _ = trained_model(spark, tables_dir)
    posts = _posts(spark, tables_dir)
    counted = metrics.observe_count(posts, "score_corpus_batch",
                                    scored=F.col("text").isNotNull(), skipped=F.col("text").isNull())
    return sentiment.score(model, counted.select("line_no", "text"))


def export_predictions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write text and prediction as CSV with a header to ``path`` (default: a fresh folder); return it read back."""
    scored = score_corpus_batch(spark, tables_dir).select("text", "prediction")
    path = path or os.path.join(run_dir(spark, "export_predictions"), "predictions_csv")
    csv_files.write_csv(scored, path)
    return csv_files.read_csv(spark, path, scored.schema)


def scoring_input_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows handed to batch scoring, and those with text."""
    posts = _posts(spark, tables_dir)
    return posts.agg(F.count("*").alias("input_rows"),
                     F.count_if(F.col("text").isNotNull()).alias("scoreable_rows"))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts on several lines, with their labels and whether they disagree."""
    rows = complete_rows(spark, tables_dir)
    g = rows.groupBy("text").agg(F.count("*").alias("lines"),
                                 F.count_if(F.col("sentiment") == 1).alias("positive"),
                                 F.array_sort(F.collect_set("sentiment")).alias("labels"))
    return g.where(F.col("lines") >= 2).withColumn("conflict", F.size("labels") > 1)
