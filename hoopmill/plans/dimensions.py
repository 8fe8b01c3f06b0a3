"""Load and correct the manually maintained team and award winner dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmill.operators import cleaning, validation
from hoopmill.operators.teams import join_team_attributes
from hoopmill.plans.common import union_with_label, upsert_into
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse


class InvalidDimensionError(Exception):
    """Raised when a supplied dimension has null or duplicate keys."""


def replace_dimensions(
    warehouse: Warehouse, teams: DataFrame, winners: DataFrame
) -> DataFrame:
    """Overwrite both dimensions and return the teams with their ``mvp_seasons`` count.

    A null ``is_active`` defaults to true. Winners whose team is missing from ``teams`` are written
    to ``rejected_winners`` instead.
    """
    _validate_keys({tables.TEAMS: teams, tables.MVP_WINNERS: winners})
    joined = join_team_attributes(winners, teams, "team_id", listed_id="team_id")
    is_valid = expr("team_id <=> listed_id")
    warehouse.replace_all(
        {
            tables.TEAMS: teams.fillna({"is_active": True}),
            tables.MVP_WINNERS: joined.filter(is_valid),
            tables.REJECTED_WINNERS: joined.filter(~is_valid),
        }
    )
    stored_teams, stored_winners = map(
        warehouse.read, (tables.TEAMS, tables.MVP_WINNERS)
    )
    mvp_counts = stored_winners.groupBy("team_id").agg(expr("count(*) AS mvp_seasons"))
    return stored_teams.join(mvp_counts, "team_id", "left").fillna({"mvp_seasons": 0})


def correct_winners(warehouse: Warehouse) -> DataFrame:
    """Reconcile winners by name, overwrite the table and return each row with its ``status``."""
    input_dfs = map(
        warehouse.read, (tables.MVP_WINNERS, tables.RAW_PLAYER_SEASONS, tables.TEAMS)
    )
    corrected = materialize(cleaning.reconcile_winners(*input_dfs))
    warehouse.replace(tables.MVP_WINNERS, corrected)
    return corrected


def add_missing_winners(warehouse: Warehouse, winners: DataFrame) -> DataFrame:
    """Insert winners for league seasons without one; return the table with an ``inserted`` flag."""
    table = tables.MVP_WINNERS
    _validate_keys({table: winners})
    existing_keys = warehouse.read(table).selectExpr(*table.key, "true AS known")
    stored_winners = upsert_into(warehouse, table, winners, overwrite_if="false")
    return stored_winners.join(existing_keys, list(table.key), "left").selectExpr(
        *table.columns, "known IS NULL AS inserted"
    )


def _validate_keys(dimensions: Mapping[tables.Table, DataFrame]) -> None:
    summaries = {
        table.name: validation.summarize_key_violations(df, table.key)
        for table, df in dimensions.items()
    }
    if (
        violations := union_with_label(summaries)
        .filter("null_keys + repeated_keys > 0")
        .collect()
    ):
        raise InvalidDimensionError(
            "; ".join(str(violation.asDict()) for violation in violations)
        )
