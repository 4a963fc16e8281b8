"""Forecast from an hour's tweets and prices whether a coin's price rises in the next hour."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_mentions", "positive_share", "rose", "fell"]


def with_features(examples: DataFrame) -> DataFrame:
    """Add ``FEATURES`` from mentions, positive_share and known_change.

    Price changes count by their sign, so that one absurd price cannot bend the model. An
    unknown change is neither up nor down.
    """
    change = F.coalesce("known_change", F.lit(0.0))
    return examples.withColumns({"log_mentions": F.log1p("mentions"), "rose": (change > 0).cast("double"),
                                 "fell": (change < 0).cast("double")})


def fit_direction(train: DataFrame) -> PipelineModel:
    """A logistic regression of ``label`` (1.0 for a rise) on the features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, probabilityCol="probabilities"),
    ]).fit(with_features(train))


def forecast(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``probability``, the model's chance of a rise."""
    scored = model.transform(with_features(examples))
    return scored.select(*examples.columns, F.get(vector_to_array("probabilities"), F.lit(1)).alias("probability"))
