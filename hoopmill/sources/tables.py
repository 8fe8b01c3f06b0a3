"""Schemas, primary keys and upsert rules for every table. Schemas are never inferred."""

from dataclasses import dataclass, replace

FRACTION = "decimal(5,3)"
TENTHS = "decimal(5,1)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: The table's warehouse directory name and the stem of its input file name.
        columns: Ordered mapping of column name to Spark SQL type.
        key: Primary key columns; empty for append-only tables.
        fixed: Immutable columns that keep their original value on upsert.
        by_season: Whether files are partitioned by season, so that an update rewrites only the
            affected seasons.
        bucket_by: The id column used to hash-bucket each season partition.
        optional: Columns missing from input files and earlier table versions, read there as null.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    by_season: bool = False
    bucket_by: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]


# Landing zone and dimension tables.

API_PAYLOADS = Table(
    "api_payloads",
    {
        "payload_id": "bigint",
        "league_id": "bigint",
        "endpoint": "string",
        "season": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

TEAMS = Table(
    "teams",
    {
        "team_id": "bigint",
        "league_id": "bigint",
        "team_name": "string",
        "team_abbr": "string",
        "city": "string",
        "conference": "string",
        "division": "string",
        "is_active": "boolean",
    },
    key=("team_id",),
)

MVP_WINNERS = Table(
    "mvp_winners",
    {
        "league_id": "bigint",
        "season": "string",
        "player_id": "bigint",
        "player_name": "string",
        "team_id": "bigint",
        "team_abbr": "string",
    },
    key=("league_id", "season"),
)

SEASON_CALENDAR = Table(
    "season_calendar",
    {"season": "string", "start_date": "date", "end_date": "date"},
    key=("season",),
)

# Raw layer: typed rows parsed from API responses, each with its source row as JSON.

_PROVENANCE = {"raw_data": "string", "ingested_at": "timestamp_ntz"}

_MATCHUP_COLUMNS = {
    "league_id": "bigint",
    "game_date": "date",
    "season": "string",
    "home_team_id": "bigint",
    "away_team_id": "bigint",
}

RAW_GAMES = Table(
    "raw_games",
    {
        "game_id": "string",
        **_MATCHUP_COLUMNS,
        "home_team_score": "int",
        "away_team_score": "int",
        "game_status": "string",
        **_PROVENANCE,
    },
    key=("game_id",),
    fixed=tuple(_MATCHUP_COLUMNS),
    by_season=True,
    bucket_by="league_id",
)

RAW_TEAM_STATS = Table(
    "raw_team_stats",
    {
        "team_id": "bigint",
        "league_id": "bigint",
        "game_id": "string",
        "stat_date": "date",
        "wins": "int",
        "losses": "int",
        "win_pct": FRACTION,
        "points_per_game": TENTHS,
        "opp_points_per_game": TENTHS,
        "field_goal_pct": FRACTION,
        "three_point_pct": FRACTION,
        "free_throw_pct": FRACTION,
        "rebounds_per_game": TENTHS,
        "assists_per_game": TENTHS,
        **_PROVENANCE,
    },
)

RAW_STANDINGS = Table(
    "raw_season_standings",
    {
        "team_id": "bigint",
        "season": "string",
        "league_id": "bigint",
        "conference": "string",
        "conference_rank": "int",
        "wins": "int",
        "losses": "int",
        "win_pct": FRACTION,
        "games_back": TENTHS,
        **_PROVENANCE,
    },
    key=("team_id", "season"),
    by_season=True,
    bucket_by="league_id",
)

RAW_PLAYOFF_GAMES = Table(
    "raw_playoff_games",
    {
        "game_id": "string",
        "team_id": "bigint",
        "league_id": "bigint",
        "season": "string",
        "game_date": "date",
        "opponent_team_id": "bigint",
        "matchup": "string",
        "win_loss": "string",
        "pts": "int",
        **_PROVENANCE,
    },
    key=("game_id", "team_id"),
    fixed=("league_id", "season", "game_date"),
    by_season=True,
    bucket_by="team_id",
)

RAW_PLAYER_SEASONS = Table(
    "raw_player_season_stats",
    {
        "player_id": "bigint",
        "season": "string",
        "league_id": "bigint",
        "player_name": "string",
        "team_id": "bigint",
        "games_played": "int",
        "points_per_game": TENTHS,
        "rebounds_per_game": TENTHS,
        "assists_per_game": TENTHS,
        "steals_per_game": "decimal(4,2)",
        "blocks_per_game": "decimal(4,2)",
        "fg_pct": FRACTION,
        "three_pt_pct": FRACTION,
        "ft_pct": FRACTION,
        "minutes_per_game": TENTHS,
        "player_efficiency_rating": "decimal(5,2)",
        "win_shares": "decimal(6,2)",
        **_PROVENANCE,
    },
    key=("player_id", "season"),
    by_season=True,
    bucket_by="league_id",
)

RAW_MVP_SEASONS = replace(
    RAW_PLAYER_SEASONS, name="raw_mvp_season_stats", by_season=False, bucket_by=None
)

RAW_SHOT_ZONES = Table(
    "raw_shot_zone_splits",
    {
        "player_id": "bigint",
        "season": "string",
        "zone": "string",
        "league_id": "bigint",
        "player_name": "string",
        "fga": "int",
        "fgm": "int",
        "fg_pct": FRACTION,
        **_PROVENANCE,
    },
    key=("player_id", "season", "zone"),
    by_season=True,
    bucket_by="league_id",
)

LEAGUE_AVERAGES = Table(
    "league_season_averages",
    {
        "league_id": "bigint",
        "season": "string",
        "qualified_players": "bigint",
        "avg_pts": "double",
        "avg_reb": "double",
        "avg_ast": "double",
        "avg_fga": "double",
        "avg_fta": "double",
        "avg_fg_pct": "double",
        "source": "string",
        "min_minutes": "double",
    },
    key=("league_id", "season"),
)

# Processed layer.

GAMES = Table(
    "games",
    {
        "game_id": "string",
        **_MATCHUP_COLUMNS,
        "home_score": "int",
        "away_score": "int",
        "winner_id": "bigint",
        "point_differential": "bigint",
        "total_score": "bigint",
        "is_playoff": "boolean",
        "game_status": "string",
    },
    key=("game_id",),
    fixed=(*_MATCHUP_COLUMNS, "is_playoff", "game_status"),
    by_season=True,
    bucket_by="league_id",
)

COMPLETE_GAMES = Table(
    "complete_games",
    {**GAMES.columns, "source": "string"},
    key=GAMES.key,
    by_season=True,
)

TEAM_STATS = Table(
    "team_stats",
    {
        "team_id": "bigint",
        "stat_date": "date",
        "season": "string",
        "league_id": "bigint",
        "games_played": "bigint",
        "wins": "bigint",
        "losses": "bigint",
        "win_pct": "double",
        "avg_points": "double",
        "avg_opp_points": "double",
        "point_diff": "double",
        "home_record": "string",
        "away_record": "string",
        "last_5_record": "string",
    },
    key=("team_id", "stat_date"),
    by_season=True,
    bucket_by="team_id",
)

TEAM_FORM = replace(
    TEAM_STATS,
    name="team_form",
    columns={
        **TEAM_STATS.columns,
        "fg_pct": FRACTION,
        "three_pt_pct": FRACTION,
        "ft_pct": FRACTION,
        "rebounds_per_game": TENTHS,
        "assists_per_game": TENTHS,
        "turnovers_per_game": TENTHS,
    },
)

PLAYOFF_FORM = replace(
    TEAM_STATS,
    name="playoff_form",
    columns={
        **TEAM_STATS.columns,
        "regular_games": "bigint",
        "regular_win_pct": "double",
        "regular_point_diff": "double",
    },
)

# Analytics layer.

SHOOTING_ZONES = Table(
    "player_shooting_zones",
    {
        "player_id": "bigint",
        "season": "string",
        "zone": "string",
        "league_id": "bigint",
        "player_name": "string",
        "team_id": "bigint",
        "fga": "int",
        "fgm": "int",
        "fg_pct": FRACTION,
        "zone_frequency": "double",
        "league_fg_pct": "double",
        "league_attempt_share": "double",
    },
    key=("player_id", "season", "zone"),
    by_season=True,
)

ZONE_BASELINE = Table(
    "league_zone_baseline",
    {
        "league_id": "bigint",
        "season": "string",
        "zone": "string",
        "players": "bigint",
        "attempts": "bigint",
        "made": "bigint",
        "league_fg_pct": "double",
        "league_attempt_share": "double",
    },
    key=("league_id", "season", "zone"),
    by_season=True,
    bucket_by="league_id",
)

PLAYOFF_UPSETS = Table(
    "playoff_upsets",
    {
        "season": "string",
        "higher_seed_team_id": "bigint",
        "league_id": "bigint",
        "round": "string",
        "higher_seed_rank": "int",
        "lower_seed_team_id": "bigint",
        "lower_seed_rank": "int",
        "series_result": "string",
        "upset_margin": "int",
    },
    key=("season", "higher_seed_team_id"),
    by_season=True,
    bucket_by="higher_seed_team_id",
)

MVP_PROFILES = Table(
    "mvp_season_profiles",
    {
        "league_id": "bigint",
        "season": "string",
        "player_id": "bigint",
        "player_name": "string",
        "points_per_game": TENTHS,
        "rebounds_per_game": TENTHS,
        "assists_per_game": TENTHS,
        "fg_pct": FRACTION,
        "three_pt_pct": FRACTION,
        "player_efficiency_rating": "decimal(5,2)",
        "win_shares": "decimal(6,2)",
        "ts_pct": "double",
        "team_wins": "int",
        "team_seed": "int",
        "team_win_pct": FRACTION,
        "league_avg_pts": "double",
        "league_avg_reb": "double",
        "league_avg_ast": "double",
        "league_avg_ts_pct": "double",
    },
    key=("league_id", "season"),
    by_season=True,
)

MVP_MODEL_INPUTS = Table(
    "mvp_model_inputs",
    {"feature": "string", "coefficient": "double", "importance": "double"},
    key=("feature",),
)

# Monitoring. The first two tables hold imported history; this project's jobs append to the logs.

RUN_HISTORY = Table(
    "dag_runs",
    {
        "run_id": "bigint",
        "league_id": "bigint",
        "dag_name": "string",
        "execution_date": "timestamp_ntz",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "status": "string",
        "error_message": "string",
        "records_processed": "int",
    },
    key=("run_id",),
)

CHECK_HISTORY = Table(
    "data_quality_checks",
    {
        "check_id": "bigint",
        "league_id": "bigint",
        "check_name": "string",
        "table_name": "string",
        "check_date": "timestamp_ntz",
        "passed": "boolean",
        "records_checked": "int",
        "records_failed": "int",
        "check_details": "string",
        "error_message": "string",
    },
    key=("check_id",),
)

RUN_LOG = Table(
    "run_log",
    {
        "run_id": "bigint",
        "league_id": "bigint",
        "dag_name": "string",
        "execution_date": "timestamp_ntz",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "duration_seconds": "bigint",
        "status": "string",
        "error_message": "string",
        "records_processed": "int",
    },
)

CHECK_LOG = Table(
    "check_log",
    {
        "league_id": "bigint",
        "table_name": "string",
        "check_name": "string",
        "passed": "boolean",
        "records_checked": "bigint",
        "records_failed": "bigint",
        "failure_rate": "double",
        "check_date": "timestamp_ntz",
        "check_details": "string",
        "error_message": "string",
    },
)

GATE_FAILURES = Table(
    "gate_failures",
    {
        "gated_at": "timestamp_ntz",
        "league_id": "bigint",
        "failures": "bigint",
        "message": "string",
    },
)

MISSING_DATA = Table(
    "missing_data_report",
    {
        "league_id": "bigint",
        "season": "string",
        "table_name": "string",
        "column_name": "string",
        "row_count": "bigint",
        "missing": "bigint",
        "missing_share": "double",
        "status": "string",
    },
    key=("league_id", "season", "table_name", "column_name"),
)

BACKFILL_REQUESTS = Table(
    "backfill_requests",
    {
        "league_id": "bigint",
        "season": "string",
        "start_date": "date",
        "end_date": "date",
        "reason": "string",
        "games": "bigint",
    },
)

# Incremental processing state, used to skip completed work.

GAME_CHANGES = Table(
    "game_changes",
    {
        "raw_version": "bigint",
        "game_id": "string",
        **_MATCHUP_COLUMNS,
        "result_changed": "boolean",
    },
)

SEASON_COUNTS = Table(
    "season_counts",
    {
        "table_name": "string",
        "league_id": "bigint",
        "season": "string",
        "measure": "string",
        "value": "bigint",
        "stamp": "string",
    },
    key=("league_id", "season", "measure"),
)

RECONCILED_SEASONS = Table(
    "reconciled_seasons",
    {"table_name": "string", "season": "string", "state": "string"},
    key=("table_name", "season"),
)

# Audit tables for records that the jobs could not resolve.

UNRESOLVED_TOP_SEEDS = Table(
    "unresolved_top_seeds",
    {
        "season": "string",
        "team_id": "bigint",
        "league_id": "bigint",
        "conference": "string",
        "reason": "string",
        "games_logged": "bigint",
    },
    key=("season", "team_id"),
)

WINNERS_WITHOUT_STANDINGS = replace(MVP_WINNERS, name="winners_without_standings")

SEASONS_WITHOUT_WINNER = Table(
    "seasons_without_winner",
    {"league_id": "bigint", "season": "string"},
    key=("league_id", "season"),
)

# Validation outputs: accepted and quarantined rows.

ADMITTED_GAMES = Table(
    "admitted_games",
    {"payload_id": "bigint", **RAW_GAMES.columns},
    key=("payload_id", "game_id"),
    by_season=True,
)

QUARANTINED_GAMES = Table(
    "quarantined_games",
    {**ADMITTED_GAMES.columns, "reason": "string"},
    key=ADMITTED_GAMES.key,
    by_season=True,
)

UNPAIRED_PLAYOFF_ROWS = Table(
    "unpaired_playoff_rows",
    {**RAW_PLAYOFF_GAMES.columns, "reason": "string"},
    key=RAW_PLAYOFF_GAMES.key,
)

REJECTED_WINNERS = replace(MVP_WINNERS, name="rejected_winners")

PURGED_TEAMS = replace(
    TEAMS, name="purged_teams", columns={**TEAMS.columns, "was_listed": "boolean"}
)

PURGED_GAMES = replace(
    RAW_GAMES,
    name="purged_games",
    columns={**RAW_GAMES.columns, "payload_id": "bigint"},
)

CONSTRAINT_VIOLATIONS = Table(
    "constraint_violations",
    {
        "payload_id": "bigint",
        "row_position": "int",
        "rule": "string",
        "endpoint": "string",
        "league_id": "bigint",
        "season": "string",
    },
    key=("payload_id", "row_position", "rule"),
    by_season=True,
)


def all_tables() -> list[Table]:
    """Return every table defined in this module."""
    return [value for value in globals().values() if isinstance(value, Table)]
