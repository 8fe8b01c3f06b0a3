"""Which statistical profile wins the award: a logistic regression on player-seasons.

The award goes to the best of a league season, not to whoever passes some bar, so every measure is
expressed in standard deviations from that league season's mean.
"""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from hoopmill.operators.awards import add_shooting_stats
from hoopmill.operators.keys import LEAGUE_SEASON, TEAM_SEASON
from hoopmill.operators.ordering import with_row_number
from hoopmill.operators.skew import aggregate_with_separate_shuffle
from hoopmill.sources.scratch import materialize

FEATURES = (
    "points_per_game",
    "rebounds_per_game",
    "assists_per_game",
    "steals_per_game",
    "blocks_per_game",
    "minutes_per_game",
    "games_played",
    "ts_pct",
    "team_win_pct",
    "team_seed",
)

# Use L2 regularization because winners are rare and often perfectly separable from the rest.
_REG_PARAM = 0.01


def build_candidate_features(
    player_seasons: DataFrame, standings: DataFrame, winners: DataFrame
) -> DataFrame:
    """Build each player-season's ``is_winner`` label and z-scored ``measures`` features.

    Missing features are imputed with the league-season mean.
    """
    team_records = standings.selectExpr(
        "team_id", "season", "win_pct AS team_win_pct", "conference_rank AS team_seed"
    )
    awards = winners.selectExpr(*LEAGUE_SEASON, "player_id", "true AS awarded")
    feature_exprs = [f"double({name}) AS {name}" for name in FEATURES]
    raw_features = materialize(
        add_shooting_stats(player_seasons)
        .join(team_records, TEAM_SEASON, "left")
        .selectExpr(*LEAGUE_SEASON, "player_id", *feature_exprs)
    )
    season_stats = aggregate_with_separate_shuffle(
        raw_features,
        LEAGUE_SEASON,
        *[expr(f"avg({name}) AS mean_{name}") for name in FEATURES],
        *[expr(f"stddev_pop({name}) AS spread_{name}") for name in FEATURES],
    )
    z_scores = ", ".join(
        f"coalesce(try_divide({name} - mean_{name}, spread_{name}), 0)"
        for name in FEATURES
    )
    return (
        raw_features.join(season_stats, LEAGUE_SEASON)
        .join(awards, [*LEAGUE_SEASON, "player_id"], "left")
        .selectExpr(
            "player_id",
            "season",
            "league_id",
            "awarded IS NOT NULL AS is_winner",
            f"array({z_scores}) AS measures",
        )
    )


def fit_model(candidates: DataFrame) -> LogisticRegressionModel | None:
    """Fit on the league seasons whose winner is in ``candidates``; return None if there are none."""
    labelled_seasons = candidates.filter("is_winner").select(*LEAGUE_SEASON)
    if labelled_seasons.isEmpty():
        return None
    training = candidates.join(labelled_seasons, LEAGUE_SEASON, "left_semi").select(
        expr("double(is_winner) AS label"),
        array_to_vector("measures").alias("features"),
    )
    return LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training)


def score_candidates(
    candidates: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Score and rank the candidates within each league season. Without a model, all scores are 0."""
    if model is None:
        scored = candidates.withColumn("score", lit(0.0))
    else:
        scored = model.transform(
            candidates.withColumn("features", array_to_vector("measures"))
        ).withColumn("score", vector_to_array("probability")[1])
    scored = scored.select("player_id", "season", "league_id", "is_winner", "score")
    return with_row_number(
        scored, LEAGUE_SEASON, [desc("score"), "player_id"], "score_rank"
    )


def get_feature_weights(
    spark: SparkSession, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return each feature's coefficient (log odds per standard deviation) and relative importance."""
    coefficients = (
        [0.0] * len(FEATURES)
        if model is None
        else model.coefficients.toArray().tolist()
    )
    total = sum(map(abs, coefficients)) or 1.0
    weights = {
        "feature": FEATURES,
        "coefficient": coefficients,
        "importance": [abs(value) / total for value in coefficients],
    }
    return spark.createDataFrame(pa.table(weights))
