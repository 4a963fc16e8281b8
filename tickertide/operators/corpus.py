"""Labelled training corpus: cleaning, splitting and term statistics."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 42


def training_rows(posts: DataFrame) -> DataFrame:
    """The training table: line_no, text (the cleaned text) and sentiment, unchanged."""
    return posts.select("line_no", F.col("clean_text").alias("text"), "sentiment")


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Rows with both text and sentiment; an empty text is complete."""
    return rows.where(F.col("text").isNotNull() & F.col("sentiment").isNotNull())


def label_index(rows: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Labels numbered by descending frequency, ties by the label's text ascending."""
    counts = rows.groupBy(label_col).agg(F.count("*").alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col(label_col).cast("string").asc())
    return counts.select(label_col, "rows", (F.row_number().over(w) - 1).cast("double").alias("label_index"))


def split_flag(key: str = "line_no", train_share: float = 0.8, seed: int = SPLIT_SEED):
    """True for the training part: a seeded hash of the key, independent of partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return u < F.lit(train_share)


def train_test_split(rows: DataFrame, key: str = "line_no", train_share: float = 0.8,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Each row with part 'train' or 'test'."""
    return rows.withColumn("part", F.when(split_flag(key, train_share, seed), "train").otherwise("test"))


def tokenize(rows: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Lower-case and split at each single white-space character (the classifier's tokenizer)."""
    return Tokenizer(inputCol=text_col, outputCol=out_col).transform(rows)


def remove_stop_words(rows: DataFrame, tokens_col: str = "tokens", out_col: str = "filtered") -> DataFrame:
    """Drop the classifier's English stop words, ignoring case."""
    return StopWordsRemover(inputCol=tokens_col, outputCol=out_col).transform(rows)


def term_counts(tokens: DataFrame, key: str = "line_no", tokens_col: str = "tokens") -> DataFrame:
    """(key, term, count): occurrences of each term in each row.

    All tokens of a row sit in one partition, so the map-side partial
    aggregation already reduces each row to its distinct terms.
    """
    return (tokens.select(key, F.explode(tokens_col).alias("term"))
            .groupBy(key, "term").agg(F.count("*").alias("count")))


def term_document_frequency(counts: DataFrame) -> DataFrame:
    """Per term: docs (rows containing it) and occurrences (total count)."""
    return counts.groupBy("term").agg(F.count("*").alias("docs"), F.sum("count").alias("occurrences"))


def tf_idf(counts: DataFrame, doc_freq: DataFrame, n_docs: int | Column) -> DataFrame:
    """count * ln((N + 1) / (docs + 1)) per (row, term), unnormalised."""
    idf = F.ln((n_docs + F.lit(1.0)) / (F.col("docs") + F.lit(1.0)))
    return (counts.join(doc_freq.select("term", "docs"), "term", "inner")
            .select("line_no", "term", "count", idf.alias("idf"))
            .withColumn("weight", F.col("count") * F.col("idf")))
