"""The price direction forecast and the choice of regularisation: laws that hold whatever is learned."""

import json
from datetime import datetime, timedelta

import pytest

from tests.conftest import tables
from tests.small import coins_df
from tickertide import schemas
from tickertide.models.sentiment import load_model
from tickertide.plans import mentions, training

START = datetime(2026, 5, 4)


def _tables(spark, folder, changes):
    """Made-up tweets and charts of one coin: each hour's price moves as ``changes`` says and is charted in time."""
    charts, tweets, end = [], [], (START - datetime(1970, 1, 1)).total_seconds() * 1000
    for i, change in enumerate(changes):
        prices = [[end + i * 3_600_000 + 60_000, 100.0], [end + i * 3_600_000 + 3_000_000, 100.0 + change]]
        charts.append(("bitcoin", START + timedelta(hours=i, minutes=55), json.dumps({"prices": prices})))
        tweets.append((str(i), (START + timedelta(hours=i, minutes=5)).isoformat(), "Bitcoin!", float(i % 2)))
    coins_df(spark).write.parquet(f"{folder}/coins.parquet")
    spark.createDataFrame(charts, "id string, fetched_at timestamp, body string").write.parquet(f"{folder}/chart_responses.parquet")
    spark.createDataFrame(tweets, schemas.SCORED_TWEET).write.parquet(f"{folder}/scored_tweets.parquet")
    return folder


def test_forecast_learns_from_earlier_hours_only(spark, tmp_path):
    moves = [1, -1] * 10 + [1]  # 20 examples: the last four hours are forecast
    model = str(tmp_path / "model")
    first = mentions.price_direction_forecast(spark, _tables(spark, str(tmp_path / "a"), moves), model).orderBy("hour").collect()
    assert [(r.hour - START).total_seconds() / 3600 for r in first] == [16, 17, 18, 19]
    assert [r.rise for r in first] == [0, 1, 0, 1] == [r.prediction for r in first]
    # Other outcomes after the first forecast hour leave its forecast as it was.
    later = moves[:17] + [5, 5, 5, 5]
    second = mentions.price_direction_forecast(spark, _tables(spark, str(tmp_path / "b"), later), model).orderBy("hour").collect()
    assert second[0].probability == first[0].probability and second[0].rise == 1
    assert len(load_model(model).stages) == 2


@pytest.mark.parametrize("moves, want", [([1], []), ([1, 1], [(1, None, None)])])
def test_forecast_without_earlier_hours(spark, tmp_path, moves, want):
    got = mentions.price_direction_forecast(spark, _tables(spark, str(tmp_path), moves)).collect()
    assert [(r.rise, r.probability, r.prediction) for r in got] == want


def test_tuning_chooses_the_most_accurate_strength(spark, tmp_path):
    path, folder = str(tmp_path / "model"), tables("sf0.001")
    for strengths in ((0.1,), (0.01, 1000.0, 2000.0)):
        rows = training.tune_sentiment_model(spark, folder, path, strengths, folds=2).collect()
        assert [r.regularisation for r in rows] == list(strengths)
        chosen, = [r for r in rows if r.chosen]
        assert (chosen.mean_accuracy, -chosen.regularisation) == max((r.mean_accuracy, -r.regularisation) for r in rows)
        assert all((r.holdout_accuracy is not None) == r.chosen for r in rows)
        assert load_model(path).stages[5].getRegParam() == chosen.regularisation
