"""Train the award model on past seasons and rank the players in later seasons."""

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import award_model
from hoopmill.plans import typed_fields
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """The player ranking, feature weights and saved model path (None if no model was fitted)."""

    ranking: DataFrame
    inputs: DataFrame
    model_path: str | None


def forecast_awards(warehouse: Warehouse, first_scored_season: str) -> Forecast:
    """Train on the seasons before ``first_scored_season`` and score from that season onward.

    The model is saved to a new directory under ``models``, and its feature weights are written to
    ``mvp_model_inputs``.
    """
    source_tables = (
        tables.RAW_PLAYER_SEASONS,
        tables.RAW_STANDINGS,
        tables.MVP_WINNERS,
    )
    input_dfs = [typed_fields.read(warehouse, table) for table in source_tables]
    candidates = materialize(award_model.build_candidate_features(*input_dfs))
    is_training_season = col("season") < first_scored_season
    model = award_model.fit_model(candidates.filter(is_training_season))

    def save_model() -> str | None:
        if model is None:
            log.warning("no winner before %s to learn from", first_scored_season)
            return None
        path = f"{warehouse.root}/models/mvp-likelihood-{uuid.uuid4().hex}"
        model.save(path)
        log.info("saved the award model to %s", path)
        return path

    weights = award_model.get_feature_weights(warehouse.spark, model)
    return Forecast(
        *run_concurrently(
            warehouse.spark,
            partial(
                award_model.score_candidates,
                candidates.filter(~is_training_season),
                model,
            ),
            partial(warehouse.replace, tables.MVP_MODEL_INPUTS, weights),
            save_model,
        )
    )
