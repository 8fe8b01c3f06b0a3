"""Builders for small test tables and API responses. All teams, players and scores are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoopmill.operators import landing
from hoopmill.sources import tables
from hoopmill.sources.tables import Table

SEASON = "2023-24"
INGESTED_AT = datetime(2024, 1, 1)
FETCHED_AT = datetime(2024, 2, 1)

INPUT_TABLES = (
    tables.API_PAYLOADS,
    tables.TEAMS,
    tables.MVP_WINNERS,
    tables.SEASON_CALENDAR,
    tables.RAW_GAMES,
    tables.RAW_TEAM_STATS,
    tables.RAW_STANDINGS,
    tables.RAW_PLAYOFF_GAMES,
    tables.RAW_PLAYER_SEASONS,
    tables.RAW_SHOT_ZONES,
    tables.RUN_HISTORY,
    tables.CHECK_HISTORY,
)
GAME_HEADERS = ["GAME_ID", "GAME_DATE", "TEAM_ID", "MATCHUP", "PTS"]

_DEFAULTS = {
    "league_id": 1,
    "season": SEASON,
    "ingested_at": INGESTED_AT,
    "fetched_at": FETCHED_AT,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the given day of November 2023, rolling over into later months."""
    return date(2023, 10, 31) + timedelta(number)


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Omitted league, season and timestamps get defaults; others are null."""
    rows = list(rows)
    assert all(row.keys() <= table.columns.keys() for row in rows), "unknown column"
    columns = {}
    for name, data_type in table.columns.items():
        values = [row.get(name, _DEFAULTS.get(name)) for row in rows]
        if data_type.startswith("decimal"):
            precision, scale = map(
                int, data_type.removeprefix("decimal(")[:-1].split(",")
            )
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(decimals, pa.decimal128(precision, scale))
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def frame(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def write_file(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def write_inputs(data_dir: Path, rows: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write every input table to ``data_dir`` as Parquet; tables not in ``rows`` are empty."""
    for table in INPUT_TABLES:
        write_file(data_dir / f"{table.name}.parquet", table, rows.get(table, ()))
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect SQL expressions as sorted tuples, or as scalars if exactly one is given."""
    collected = [tuple(row) for row in rows.selectExpr(*columns or "*").collect()]
    collected.sort(key=lambda row: [(cell is None, cell) for cell in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def team(team_id: int, abbreviation: str | None = None, **columns: object) -> dict:
    return {
        "team_id": team_id,
        "team_name": f"Team {team_id}",
        "team_abbr": abbreviation or f"T{team_id}",
        "is_active": True,
        **columns,
    }


def game(number: int, home: tuple, away: tuple, **columns: object) -> dict:
    """Build a completed raw game on ``day(number)``; ``home`` and ``away`` are (team id, score)."""
    return {
        "game_id": f"{number:03d}",
        "game_date": day(number),
        "home_team_id": home[0],
        "home_team_score": home[1],
        "away_team_id": away[0],
        "away_team_score": away[1],
        "game_status": "final",
        **columns,
    }


def standing(team_id: int, rank: int | None, **columns: object) -> dict:
    return {
        "team_id": team_id,
        "conference_rank": rank,
        "conference": "East",
        **columns,
    }


def playoff_run(team_id: int, *series: tuple[int | None, str]) -> list[dict]:
    """Build a team's playoff games on consecutive days from (opponent id, W/L string) pairs."""
    results = [
        (opponent, result) for opponent, outcomes in series for result in outcomes
    ]
    return [
        {
            "game_id": f"{team_id}-{number:02d}",
            "game_date": day(number),
            "team_id": team_id,
            "opponent_team_id": opponent,
            "win_loss": result,
        }
        for number, (opponent, result) in enumerate(results, start=1)
    ]


def flat_body(headers: Sequence[str], rows: Sequence[Sequence]) -> str:
    return json.dumps({"resultSets": [{"headers": headers, "rowSet": rows}]})


def payload(
    payload_id: int, endpoint: str, body: str | None, **metadata: object
) -> dict:
    return {"payload_id": payload_id, "endpoint": endpoint, "payload": body, **metadata}


def games_payload(payload_id: int, *games: Mapping, **metadata: object) -> dict:
    """Build an API payload with a home row and an away row for each raw game."""
    rows = [
        [
            raw_game["game_id"],
            raw_game["game_date"].isoformat(),
            raw_game[f"{side}_team_id"],
            matchup,
            raw_game[f"{side}_team_score"],
        ]
        for raw_game in games
        for side, matchup in (("home", "AAA vs. BBB"), ("away", "BBB @ AAA"))
    ]
    return payload(
        payload_id, landing.GAME_SIDES, flat_body(GAME_HEADERS, rows), **metadata
    )


def shots_payload(payload_id: int, *stat_lines: Sequence, **metadata: object) -> dict:
    """Build a shot-location payload; each stat line is a player id followed by per-zone values."""
    rows = [
        [player, f"Player {player}", 1, "T1", 25, "P", *cells]
        for player, *cells in stat_lines
    ]
    body = json.dumps({"resultSets": {"rowSet": rows}})
    return payload(payload_id, landing.SHOT_LOCATIONS, body, **metadata)
