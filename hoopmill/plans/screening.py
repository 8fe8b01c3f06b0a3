"""Validate landed payloads before they are loaded.

Results accumulate across runs. Earlier results are replaced only for revalidated records.
"""

from pyspark.sql import DataFrame

from hoopmill.operators import cleaning, records, validation
from hoopmill.plans.common import parse_season_responses
from hoopmill.plans.game_loads import get_latest_fetches, merge_games
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse


def record_violations(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Write the landed rows' violations to ``constraint_violations`` and return that table."""
    violations = validation.constraint_violations(parse_season_responses(payloads))
    payload_keys = payloads.select("payload_id", "season").distinct()
    warehouse.replace_groups({tables.CONSTRAINT_VIOLATIONS: violations}, payload_keys)
    return warehouse.read(tables.CONSTRAINT_VIOLATIONS)


def validate_landed_games(
    warehouse: Warehouse, payloads: DataFrame, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Split the landed games into ``admitted_games`` and ``quarantined_games``; return them all.

    A game is admitted if both teams are active or, given ``id_range``, have ids within it. A game
    whose validation result has changed since an earlier run moves to the other table.
    """
    games = records.parse_paired_games(
        parse_season_responses(payloads)
    ).withColumnRenamed("fetched_at", "ingested_at")
    if id_range is None:
        validation_results = cleaning.validate_by_active_teams(
            games, warehouse.read(tables.TEAMS)
        )
    else:
        validation_results = cleaning.validate_by_id_range(games, *id_range)
    validation_results = materialize(validation_results)
    warehouse.replace_groups(
        {
            tables.ADMITTED_GAMES: validation_results.filter("admitted"),
            tables.QUARANTINED_GAMES: validation_results.filter("NOT admitted"),
        },
        validation_results.select("payload_id", "game_id", "season"),
    )
    return validation_results


def load_admitted_games(
    warehouse: Warehouse, validation_results: DataFrame | None = None
) -> DataFrame:
    """Load the games admitted by one validation run (default: all) and return ``raw_games``."""
    if validation_results is None:
        games = warehouse.read(tables.ADMITTED_GAMES)
    else:
        games = validation_results.filter("admitted")
    merge_games(
        warehouse,
        get_latest_fetches(games.withColumnRenamed("ingested_at", "fetched_at")),
    )
    return warehouse.read(tables.RAW_GAMES)
