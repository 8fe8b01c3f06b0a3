"""Archive purged teams and games in two regular tables so that an accidental purge can be undone.

Rolling the raw games back to an earlier version would also undo every later load. Instead, deleted
games are merged back like a refetch, so the derived tables are updated from the change log.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hoopmill.operators.games import explode_team_ids
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.merge import collapse, upsert
from hoopmill.operators.purging import TEAM_ID_COLUMNS, has_team_in_range
from hoopmill.plans.common import count_rows_by_table
from hoopmill.plans.form_update import update_team_stats
from hoopmill.plans.game_loads import FETCH_ORDER, TRACKED_GAMES, merge_games
from hoopmill.sources.scratch import materialize
from hoopmill.sources.tables import PURGED_GAMES, PURGED_TEAMS, RAW_GAMES, TEAMS
from hoopmill.sources.warehouse import Warehouse


def archive_team_range(warehouse: Warehouse, first_id: int, last_id: int) -> None:
    """Copy the teams in an id range and their raw games to the archive. This is idempotent.

    Ids that appear only in games are archived too, so those games stay purged until the id is
    restored.
    """
    game_filter = has_team_in_range(first_id, last_id)
    team_filter = _in_range(first_id, last_id)
    games = (
        warehouse.read(TRACKED_GAMES).filter(game_filter).select(*PURGED_GAMES.columns)
    )
    warehouse.update(PURGED_GAMES, games, _merge_latest_fetches)

    game_teams = explode_team_ids(
        warehouse.read(PURGED_GAMES).filter(game_filter)
    ).filter(team_filter)
    listed_teams = (
        warehouse.read(TEAMS).filter(team_filter).withColumn("was_listed", lit(True))
    )
    teams_to_archive = listed_teams.join(
        game_teams.select("team_id").distinct(), "team_id", "full"
    )
    merge = partial(upsert, table=PURGED_TEAMS, overwrite_if="new.was_listed")
    warehouse.update(
        PURGED_TEAMS, teams_to_archive.fillna({"was_listed": False}), merge
    )


def restore_teams(warehouse: Warehouse, first_id: int, last_id: int) -> DataFrame:
    """Restore the purged teams in an id range and their games, and update the derived tables.

    Returns the restored row counts for ``teams`` and ``raw_games``. A game stays archived while
    the opponent is still purged. A team re-added since the purge keeps its new row, and a reloaded
    game takes the result of its latest fetch. Rows are deleted from the archive only after they
    have been restored, so an interrupted run can be retried.
    """
    archived_teams = warehouse.read(PURGED_TEAMS)
    team_filter = _in_range(first_id, last_id)
    teams = archived_teams.filter(team_filter & col("was_listed")).select(
        *TEAMS.columns
    )
    games = warehouse.read(PURGED_GAMES).filter(has_team_in_range(first_id, last_id))
    for team_id_col in TEAM_ID_COLUMNS:
        still_purged = archived_teams.filter(~team_filter).selectExpr(
            f"team_id AS {team_id_col}"
        )
        games = games.join(still_purged, team_id_col, "left_anti")
    games = materialize(games)

    warehouse.update(TEAMS, teams, partial(upsert, table=TEAMS, overwrite_if="false"))
    merge_games(warehouse, games)
    game_keys = games.select("game_id", *LEAGUE_SEASON)
    warehouse.replace_groups({PURGED_GAMES: games.limit(0)}, game_keys)
    warehouse.delete(PURGED_TEAMS, team_filter)
    update_team_stats(warehouse)
    restored_counts = count_rows_by_table({TEAMS.name: teams, RAW_GAMES.name: games})
    return restored_counts.withColumnRenamed("row_count", "rows_restored")


def _in_range(first_id: int, last_id: int) -> Column:
    return col("team_id").between(first_id, last_id)


def _merge_latest_fetches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return collapse(stored.unionByName(incoming), PURGED_GAMES.key, FETCH_ORDER)
