"""Tests for the award model, evaluated on held-out seasons."""

import os

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from hoopmill import Warehouse
from hoopmill.operators.award_model import FEATURES
from hoopmill.plans.award_forecast import forecast_awards
from hoopmill.sources import tables
from tests.builders import values

FIRST_SCORED_SEASON = "2023-24"
SCORED_SEASON_FILTER = f"season >= '{FIRST_SCORED_SEASON}'"


def test_held_out_winners_score_higher_than_other_players(spark):
    warehouse = Warehouse.scratch(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    forecast = forecast_awards(warehouse, FIRST_SCORED_SEASON)
    labelled = forecast.ranking.selectExpr("score", "double(is_winner) AS label")
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
        >= 0.8
    )

    saved_coefficients = LogisticRegressionModel.load(forecast.model_path).coefficients
    reported_coefficients = dict(values(forecast.inputs, "feature", "coefficient"))
    assert reported_coefficients == dict(zip(FEATURES, saved_coefficients, strict=True))
    assert sum(values(forecast.inputs, "importance")) == pytest.approx(1)


def test_ranks_all_held_out_rows_without_label_leakage(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    ranking = forecast_awards(warehouse, FIRST_SCORED_SEASON).ranking
    held_out = warehouse.read(tables.RAW_PLAYER_SEASONS).filter(SCORED_SEASON_FILTER)
    assert values(ranking, "player_id", "season") == values(
        held_out, "player_id", "season"
    )
    rank_expr = "row_number() OVER (PARTITION BY league_id, season ORDER BY score DESC, player_id)"
    assert all(values(ranking, f"score BETWEEN 0 AND 1 AND score_rank = {rank_expr}"))

    winners = warehouse.read(tables.MVP_WINNERS)
    warehouse.replace(tables.MVP_WINNERS, winners.filter(f"NOT {SCORED_SEASON_FILTER}"))
    unlabelled_ranking = forecast_awards(warehouse, FIRST_SCORED_SEASON).ranking
    assert values(unlabelled_ranking, "score") == pytest.approx(
        values(ranking, "score")
    )


def test_scores_are_constant_when_training_data_has_no_winner(spark, awkward_dir):
    forecast = forecast_awards(Warehouse.scratch(spark, awkward_dir), "2000-01")
    assert forecast.model_path is None
    assert len(set(values(forecast.ranking, "score"))) == 1
