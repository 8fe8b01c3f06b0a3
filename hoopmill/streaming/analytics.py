"""Streaming jobs that incrementally update league baselines and top-seed playoff outcomes.

New data can retract an earlier result, so each job stores its deduplicated input rows in a table
and recomputes the league seasons or playoff runs that a batch affects. Both steps are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopmill.operators import landing, playoffs, records, shooting
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.merge import NOT_OLDER_CONDITION, collapse
from hoopmill.plans.analytics import derive_analytics_table
from hoopmill.plans.common import upsert_into
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse
from hoopmill.streaming.runner import start

LATEST_SHOT_LINES = Table(
    "latest_shot_lines",
    {
        "player_id": "bigint",
        "season": "string",
        "league_id": "bigint",
        "cells": "array<string>",
        "fetched_at": "timestamp_ntz",
        "payload_id": "bigint",
        "row_position": "int",
    },
    key=("player_id", "season"),
    by_season=True,
    bucket_by="league_id",
)


def stream_zone_baseline(
    warehouse: Warehouse,
    payloads: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``league_zone_baseline``. A refetch replaces a player's earlier totals."""
    state = LATEST_SHOT_LINES

    def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return collapse(stored.unionByName(incoming), state.key)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = records.parse_shot_locations(landing.parse_responses(batch))
        updates = materialize(updates.selectExpr(*state.columns))
        candidates = warehouse.read_matching(state, updates, state.key).unionByName(
            updates
        )
        affected_keys = materialize(candidates.select(*LEAGUE_SEASON).distinct())
        latest = merge_latest(
            warehouse.read_matching(state, affected_keys, LEAGUE_SEASON), updates
        )
        baseline = shooting.compute_zone_baseline(records.unpivot_zones(latest))
        # Update the state table last: only its old rows identify a player's previous league.
        warehouse.replace_groups({tables.ZONE_BASELINE: baseline}, affected_keys)
        warehouse.update(state, updates, merge_latest)

    return start(payloads, process_batch, checkpoint, interval)


def stream_playoff_upsets(
    warehouse: Warehouse,
    playoff_games: DataFrame,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming games into ``raw_playoff_games`` and keep ``playoff_upsets`` in sync.

    A late-arriving game can split a round, or change or retract an outcome, even if the rest of the
    series was loaded before the stream started. ``unresolved_top_seeds`` is updated as well.
    """
    games_table = tables.RAW_PLAYOFF_GAMES
    upsets_table = tables.PLAYOFF_UPSETS

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert_into(
            warehouse,
            games_table,
            collapse(batch, games_table.key, ["ingested_at"]),
            NOT_OLDER_CONDITION,
        )
        if not all(map(warehouse.has, (upsets_table, tables.UNRESOLVED_TOP_SEEDS))):
            warehouse.replace_all(derive_analytics_table(upsets_table, warehouse.read))
            return
        # Read the rows back: an existing game keeps its stored season, not the incoming one.
        upserted = warehouse.read_matching(games_table, batch, games_table.key)
        standings = warehouse.read(tables.RAW_STANDINGS)
        seeds = playoffs.get_top_seeds(standings.drop("raw_data"))
        seeds = materialize(seeds.join(upserted, playoffs.TEAM_SEASON_KEY, "left_semi"))
        games = warehouse.read_matching(games_table, seeds, playoffs.TEAM_SEASON_KEY)
        playoff_runs = materialize(playoffs.build_top_seed_runs(seeds, games))
        warehouse.replace_groups(
            {
                upsets_table: playoffs.compute_playoff_run_outcomes(
                    playoff_runs, standings
                )
            },
            seeds.selectExpr("season", "team_id AS higher_seed_team_id"),
        )
        warehouse.replace_groups(
            {
                tables.UNRESOLVED_TOP_SEEDS: playoffs.find_unresolved_playoff_runs(
                    playoff_runs
                )
            },
            seeds.select(*playoffs.TEAM_SEASON_KEY),
        )

    return start(playoff_games, process_batch, checkpoint, interval)
