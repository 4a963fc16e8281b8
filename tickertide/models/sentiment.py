"""TF-IDF + logistic regression sentiment classifier.

The fitted pipeline ends with a stage that decodes the classifier's label
index back to the corpus's own label, so ``prediction`` is 1.0 for positive
whatever the class balance was.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, CountVectorizer, IndexToString, StopWordsRemover, StringIndexer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL_COL = "sentiment"


def sentiment_pipeline(text_col: str = "text", label_col: str = LABEL_COL, regularisation: float = 0.0) -> Pipeline:
    """Tokenizer, stop words, term counts, IDF, label index and logistic regression."""
    return Pipeline(stages=[
        Tokenizer(inputCol=text_col, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered_words"),
        CountVectorizer(inputCol="filtered_words", outputCol="raw_features"),
        IDF(inputCol="raw_features", outputCol="features"),
        StringIndexer(inputCol=label_col, outputCol="label"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=regularisation, threshold=0.5, predictionCol="label_prediction"),
    ])


def fit_sentiment(train: DataFrame, text_col: str = "text", label_col: str = LABEL_COL,
                  partitions: int | None = None, regularisation: float = 0.0) -> PipelineModel:
    """Fit the pipeline and append the decoder from label index to the original label.

    The training rows are cached for the pipeline's several passes (vocabulary, IDF, labels
    and the optimiser's iterations). Each iteration runs one task per partition;
    ``partitions`` lowers their number for a small corpus.
    """
    if partitions:
        train = train.coalesce(partitions)
    train = train.select(text_col, label_col).persist()
    try:
        fitted = sentiment_pipeline(text_col, label_col, regularisation).fit(train)
    finally:
        train.unpersist()
    return _decoding(fitted.stages)


def _decoding(stages: list) -> PipelineModel:
    """The fitted ``stages`` and one that turns the predicted label index into the corpus's label."""
    decoder = IndexToString(inputCol="label_prediction", outputCol="predicted_label", labels=list(stages[4].labels))
    return PipelineModel(stages=[*stages, decoder])


def accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    """The share of ``rows`` (text, sentiment) whose prediction equals the sentiment; None without rows."""
    scored = score(model, rows.select("text", F.col(LABEL_COL).alias("_label")))
    return scored.agg(F.avg((F.col("prediction") == F.col("_label")).cast("double"))).first()[0]


def text_fit(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row on how the model copes with ``rows`` (text, sentiment): accuracy and the words it does not know.

    ``unknown_share`` counts repeated words and leaves stop words out. Shares of nothing are null.
    """
    scored = score(model, rows.select("text", F.col(LABEL_COL).alias("_label")))
    right = scored.agg(F.count("*").alias("test_rows"),
                       F.avg((F.col("prediction") == F.col("_label")).cast("double")).alias("accuracy"),
                       F.avg((F.col("prediction") == 1.0).cast("double")).alias("positive_share"))
    tokenizer, stop_words, counter = model.stages[:3]
    # The vocabulary has a bounded size: the counting stage keeps 262,144 terms at most.
    known = rows.sparkSession.createDataFrame([(term, True) for term in counter.vocabulary], "term string, known boolean")
    words = stop_words.transform(tokenizer.transform(rows.select("text"))).select(F.explode("filtered_words").alias("term"))
    unknown = words.join(F.broadcast(known), "term", "left").agg(F.avg(F.col("known").isNull().cast("double")))
    return right.withColumn("unknown_share", unknown.scalar())


def cross_validate(train: DataFrame, strengths: list[float], folder: str, folds: int = 3, seed: int = 42,
                   key: str = "line_no") -> list[float]:
    """Mean accuracy over the folds for each regularisation strength.

    A seeded hash of ``key`` puts every row into one fold. Vocabulary, term weights and labels
    are learned once per fold, from the other folds alone, and shared by all strengths. Each
    classifier is saved in ``folder``, new for this call, and loaded back to be measured: a
    loaded one does not carry its training data into the tasks.
    """
    rows = train.withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), key), F.lit(folds)))
    measured: list[list[float]] = [[] for _ in strengths]
    for fold in range(folds):
        rest, held = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        *features, classifier = sentiment_pipeline().getStages()
        prepared = Pipeline(stages=features).fit(rest)
        learned = prepared.transform(rest).select("features", "label").persist()
        try:
            for i, (strength, found) in enumerate(zip(strengths, measured)):
                path = f"{folder}/{fold}_{i}"
                classifier.fit(learned, {classifier.regParam: strength}).save(path)
                share = accuracy(_decoding([*prepared.stages, LogisticRegressionModel.load(path)]), held)
                if share is not None:
                    found.append(share)
        finally:
            learned.unpersist()
    return [sum(found) / len(found) for found in measured]


def vocabulary_size(model: PipelineModel) -> int:
    """Number of terms the fitted term-count stage learned."""
    return len(model.stages[2].vocabulary)


def save_model(model: PipelineModel, path: str, replace: bool = False) -> None:
    """Save the fitted pipeline at ``path``.

    An earlier model there is replaced only with ``replace=True``; by default
    an existing path is an error, so nothing the caller keeps is removed.
    """
    writer = model.write()
    if replace:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline (local or distributed file system path)."""
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``prediction``: 1.0 or 0.0 in the corpus's own labels. Null text is not scored."""
    keep = df.columns
    scored = model.transform(df.where(F.col(text_col).isNotNull()))
    return scored.select(*keep, F.col("predicted_label").cast("double").alias("prediction"))


def score_text(model: PipelineModel, text: str) -> float:
    """Score one ad hoc text: the one-row case of ``score``."""
    spark = SparkSession.getActiveSession()
    row = score(model, spark.createDataFrame([(text,)], "text string")).first()
    return row.prediction
