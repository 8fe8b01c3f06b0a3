"""Streaming jobs that update raw games and current team form, regardless of file arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from hoopmill.operators import form, landing, records
from hoopmill.operators.games import get_finished_games, explode_team_games
from hoopmill.operators.keys import TEAM_SEASON
from hoopmill.plans.form_update import update_team_stats
from hoopmill.plans.game_loads import merge_games, to_tracked_fetches
from hoopmill.sources import tables
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse
from hoopmill.streaming.runner import get_batch_token, start

_GAME_STATE_COLUMNS = {
    "game_date": "date",
    "game_id": "string",
    "is_away": "boolean",
    "league_id": "bigint",
    "points": "int",
    "opp_points": "int",
    "won": "boolean",
    **dict.fromkeys(form.SEASON_COUNTERS, "bigint"),
}

# Form per team and season. The compacted recent games hold all the state that later batches need.
CURRENT_FORM = Table(
    "current_team_form",
    {
        **tables.TEAM_STATS.columns,
        "last_games": f"array<struct<{', '.join(map(': '.join, _GAME_STATE_COLUMNS.items()))}>>",
    },
    key=("team_id", "season"),
    by_season=True,
    bucket_by="team_id",
)


def stream_games(
    warehouse: Warehouse,
    payloads: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of landed API responses into ``raw_games``.

    Scores and status come from the latest fetch, and other columns from the earliest. Ordering uses
    fetch time, not arrival time, so duplicate, late and replayed payloads give the same result.
    """
    return start(
        payloads, lambda batch, _: _merge_batch(warehouse, batch), checkpoint, interval
    )


def stream_team_stats(
    warehouse: Warehouse,
    payloads: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge games as in :func:`stream_games`, and refresh the derived tables after each batch.

    Unlike :func:`stream_team_form`, this handles duplicates, corrections and retractions, and picks
    up changes made by other jobs between batches.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        _merge_batch(warehouse, batch)
        update_team_stats(warehouse)

    return start(payloads, process_batch, checkpoint, interval)


def stream_team_form(
    warehouse: Warehouse,
    raw_games: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of raw games into ``current_team_form``. Each game must arrive only once.

    Late-arriving games are still ordered by date. To avoid double counting, the batch token is
    committed with the table and a replay of that batch is skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_token = get_batch_token(batch, batch_id)
        if warehouse.last_mark(CURRENT_FORM) != batch_token:
            games = form.compact_team_days(
                explode_team_games(get_finished_games(batch))
            )
            warehouse.update(CURRENT_FORM, games, _update_form_state, batch_token)

    return start(raw_games.drop("raw_data"), process_batch, checkpoint, interval)


def _merge_batch(warehouse: Warehouse, payloads: DataFrame) -> None:
    games = records.parse_paired_games(landing.parse_responses(payloads))
    merge_games(warehouse, to_tracked_fetches(games), provisional=True)


def _update_form_state(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    stored_games = stored.selectExpr(*TEAM_SEASON, "inline(last_games)")
    games = stored_games.unionByName(incoming.selectExpr(*stored_games.columns))
    totals = (
        form.compact_groups(games, TEAM_SEASON)
        .groupBy(*TEAM_SEASON)
        .agg(
            expr("max(game_date) AS stat_date"),
            expr("min_by(league_id, age) AS league_id"),
            expr("sum(points) AS rolling_points"),
            expr("sum(opp_points) AS rolling_opp_points"),
            expr(f"count_if(won AND age <= {form.RECENT_GAMES}) AS recent_wins"),
            expr(
                f"collect_list(struct({', '.join(_GAME_STATE_COLUMNS)})) AS last_games"
            ),
            *[expr(f"sum({name}) AS {name}") for name in form.SEASON_COUNTERS],
        )
    )
    return form.select_form_columns(totals, "last_games")
