"""Generate a small, seeded edge-case dataset that satisfies only its key constraints.

Values are drawn from tiny ranges, so ties, same-day games, teams playing themselves, players in two
leagues and equal fetch times are common. All data, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

from hoopmill.operators import landing, records
from hoopmill.sources import tables
from hoopmill.sources.tables import Table
from tests.builders import flat_body

LEAGUES = (1, 1, 2, 3)
SEASONS = ("2021-22", "2022-23", "2023-24", "2024-25")
TEAMS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9_000_000_001, 9_000_000_018)
PLAYERS = tuple(range(100, 116))
GAMES = tuple(f"{number:04d}" for number in range(700))
DATES = (
    *(date(2023, 11, 30) + timedelta(days) for days in (0, 1, 2, 62, 63)),
    *(date(2025, 1, 19) + timedelta(days) for days in (0, 1, 7, 8, 9, 15, 38, 39)),
)
TIMES = (
    datetime(2025, 1, 27),
    datetime(2025, 2, 3, 12),
    datetime(2025, 2, 26, 23, 59, 59),
)
NAMES = ("Zoe Ax", "Zoë Ax", "Zoë Ax", "ZOE AX", "Bo Øst", "Bo Ost", 'A "B" C', "")
NUMERIC_VALUES = (
    0,
    1,
    2,
    7,
    19.95,
    20,
    20.0,
    "20",
    33.5,
    0.0005,
    0.4445,
    "0.5",
    -1.25,
    99.995,
    1e3,
)
INVALID_VALUES = (None, "NaN", "Infinity", "-Infinity", "", "n/a", 3e9, 1e30)
MATCHUPS = (
    "AA vs. BB",
    "BB @ AA",
    "AA vs.  CC ",
    "CC @ BB @ AA",
    "AA@BB",
    "AA - BB",
    "A" * 21,
)
BOX_SCORE_HEADERS = (
    "PTS",
    "FGM",
    "FGA",
    "FG3M",
    "FG3A",
    "FTM",
    "FTA",
    "REB",
    "AST",
    "TOV",
)
HEADERS = {
    landing.GAME_SIDES: records.GAME_SIDE_HEADERS,
    landing.PLAYOFF_LOGS: records.PLAYOFF_HEADERS,
    landing.STANDINGS: records.STANDING_HEADERS,
    landing.TEAM_SEASONS: records.TEAM_SEASON_HEADERS,
    landing.PLAYER_SEASONS: records.PLAYER_SEASON_HEADERS,
}


def generate_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for every input table."""
    generator = _RandomDataGenerator(seed)
    return {
        tables.API_PAYLOADS: generator.payloads(),
        tables.TEAMS: generator.teams(),
        tables.MVP_WINNERS: generator.winners(),
        tables.SEASON_CALENDAR: [
            {"season": "2022-23", "start_date": DATES[1], "end_date": DATES[3]},
            {"season": "2023-24", "start_date": DATES[4], "end_date": DATES[-2]},
        ],
        tables.RAW_GAMES: generator.games(),
        tables.RAW_TEAM_STATS: generator.snapshots(),
        tables.RAW_STANDINGS: generator.standings(),
        tables.RAW_PLAYOFF_GAMES: generator.playoff_games(),
        tables.RAW_PLAYER_SEASONS: generator.player_seasons(),
        tables.RAW_SHOT_ZONES: generator.splits(),
        tables.RUN_HISTORY: generator.runs(),
        tables.CHECK_HISTORY: generator.checks(),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, *options: object) -> object:
        return None if self.random() < 0.1 else self.choice(options)

    def most(self, items) -> list:
        return [item for item in items if self.random() < 0.85]

    def number(self, options=NUMERIC_VALUES) -> object:
        return self.choice(INVALID_VALUES if self.random() < 0.1 else options)

    def identifier(self, options) -> object:
        base_id = self.choice(options)
        return self.number(
            (base_id, base_id, float(base_id), str(base_id), base_id + 0.75)
        )

    def json_text(self, value: object) -> str | None:
        text = json.dumps(value)
        return (
            self.choice((None, "", "{}", "[]", text[:-3]))
            if self.random() < 0.15
            else text
        )

    def stored(self, **columns: object) -> dict:
        return {
            "league_id": self.choice(LEAGUES),
            "ingested_at": self.choice(TIMES),
            **columns,
        }

    def teams(self) -> list[dict]:
        return [
            {
                "team_id": team_id,
                "league_id": self.choice((1, 1, 2, 4)),
                "team_name": f"Team {team_id}",
                "team_abbr": self.choice(("AA", "BB", "CC")),
                "conference": self.maybe("East", "West", "east"),
                "is_active": team_id == 1 or self.maybe(True, True, False),
            }
            for team_id in TEAMS[1:-1]
        ]

    def winners(self) -> list[dict]:
        return [
            {
                "league_id": league_id,
                "season": season,
                "player_id": self.choice(PLAYERS),
                "player_name": self.choice(NAMES),
                "team_id": self.maybe(*TEAMS),
                "team_abbr": self.maybe("AA"),
            }
            for league_id, season in self.most(product((1, 2, 3, 5), SEASONS))
        ]

    def games(self) -> list[dict]:
        def make_game(game_id: str) -> dict:
            home, away = self.choices(TEAMS, k=2)
            box_scores = {
                f"team_{team_id}": {
                    stat: self.number() for stat in self.most(BOX_SCORE_HEADERS)
                }
                for team_id in self.most((home, away))
            }
            return self.stored(
                game_id=game_id,
                game_date=self.choice(DATES),
                season=self.choice(SEASONS),
                home_team_id=home,
                away_team_id=away,
                home_team_score=self.maybe(0, 99, 100, 101, 103, 2_147_483_647),
                away_team_score=self.maybe(-1, 99, 100, 102),
                game_status=self.maybe(*["final"] * 9, "Final", "final ", "scheduled"),
                raw_data=self.json_text(box_scores),
            )

        hot_key = {
            "home_team_id": TEAMS[-1],
            "season": SEASONS[2],
            "game_date": DATES[1],
        }
        return [
            make_game(game_id) | (hot_key if self.random() < 0.2 else {})
            for game_id in self.most(GAMES)
        ]

    def snapshots(self) -> list[dict]:
        return [
            self.stored(
                team_id=self.choice((*TEAMS, 77)),
                stat_date=self.choice(DATES[:4]),
                wins=self.maybe(0, 1, 2),
                losses=self.maybe(0, 1, 2),
            )
            for _ in range(150)
        ]

    def standings(self) -> list[dict]:
        return [
            self.stored(
                team_id=team_id,
                season=season,
                conference=self.maybe("East", "West", "(none)"),
                conference_rank=self.maybe(0, 1, 1, 1, 4, 5, 8),
                wins=self.maybe(*range(5, 12)),
                losses=self.maybe(*range(5, 12)),
                win_pct=self.maybe(0, 0.5, 0.625),
            )
            for team_id, season in self.most(product((*TEAMS, 77), SEASONS))
        ]

    def playoff_games(self) -> list[dict]:
        return [
            self.stored(
                game_id=game_id,
                team_id=team_id,
                season=self.choice(SEASONS),
                game_date=self.choice(DATES[:3]),
                opponent_team_id=self.maybe(
                    *[(team_id + 1) % 9] * 3, self.choice(TEAMS), 77
                ),
                win_loss=self.maybe("W", "W", "W", "L", "w"),
                pts=self.maybe(99, 100),
            )
            for game_id in self.most(GAMES[:130])
            for team_id in self.sample(TEAMS, self.choice((1, 2, 2, 3)))
        ]

    def player_seasons(self) -> list[dict]:
        return [
            self.stored(
                player_id=player_id,
                season=season,
                player_name=self.maybe(*NAMES),
                team_id=self.maybe(*TEAMS),
                minutes_per_game=self.maybe(19.9, 20, 31.5),
                points_per_game=self.maybe(0, 10.1, 10.2, 15.5, 30),
                rebounds_per_game=self.maybe(3.3, 4.5, 4.6),
                assists_per_game=self.maybe(0.1, 0.2, 7.5),
                fg_pct=self.maybe(0.444, 0.445),
                raw_data=self.json_text(
                    {key: self.number() for key in self.most(("FGA", "FTA"))}
                ),
            )
            for player_id, season in self.most(product(PLAYERS, SEASONS))
        ]

    def splits(self) -> list[dict]:
        zones = (*records.ZONES, "Backcourt", "mid-range")
        return [
            self.stored(
                player_id=player_id,
                season=season,
                zone=zone,
                player_name=self.maybe(*NAMES[:2]),
                fga=self.maybe(0, 5, 15, 25, 40, 80, 120),
                fgm=self.maybe(0, 1, 3, 50),
                fg_pct=self.maybe(0, 0.333, 0.4, 0.415, 1, 1.2, -0.1),
                raw_data=self.json_text(
                    {"row": [player_id, "a, b", self.identifier(TEAMS)]}
                ),
            )
            for player_id, season, zone in self.most(product(PLAYERS, SEASONS, zones))
        ]

    def moment(self) -> datetime:
        offset = timedelta(
            minutes=40 * self.randrange(-3, 4), seconds=self.choice((0, 0, 1.9))
        )
        return datetime(2025, 1, 6) + offset

    def runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "league_id": self.choice((*LEAGUES, 4)),
                "dag_name": "weekly_refresh",
                "execution_date": TIMES[0],
                "start_time": self.maybe(self.moment()),
                "end_time": self.maybe(self.moment()),
                "status": self.maybe("success", "Success", "failed"),
                "error_message": self.maybe("one\ntwo"),
            }
            for run_id in range(80)
        ]

    def checks(self) -> list[dict]:
        return [
            {
                "check_id": check_id,
                "league_id": self.choice((*LEAGUES, 5)),
                "table_name": self.choice(("games", "Games")),
                "check_name": self.choice(("a", "a_b")),
                "check_date": self.moment(),
                "passed": self.random() < 0.6,
                "records_checked": self.maybe(0, 9, 2_147_483_647),
                "records_failed": self.maybe(1, 10),
            }
            for check_id in range(90)
        ]

    def payloads(self) -> list[dict]:
        endpoints = (*HEADERS, landing.GAME_SIDES, landing.SHOT_LOCATIONS, "unknown")
        responses = [
            {
                "payload_id": payload_id,
                "league_id": self.choice(LEAGUES),
                "endpoint": endpoint,
                "season": self.choice(SEASONS),
                "fetched_at": self.choice(TIMES),
                "payload": self.body(endpoint),
            }
            for payload_id, endpoint in enumerate(endpoints * 16)
        ]
        with_duplicates = responses + self.choices(responses, k=30)
        return self.sample(with_duplicates, len(with_duplicates))

    def body(self, endpoint: str) -> str | None:
        num_rows = self.choice((0, 5, 20, 40))
        if endpoint == landing.SHOT_LOCATIONS:
            headers = ["PLAYER_ID", "PLAYER_NAME", "TEAM_ID", *["other"] * 27]
            rows = [self.row(headers) for _ in range(num_rows)]
            text = json.dumps(
                {"resultSets": {"headers": [{}], "rowSet": rows}}, ensure_ascii=False
            )
        else:
            known = [
                name
                for name in HEADERS.get(endpoint, {}).values()
                if self.random() < 0.97
            ]
            headers = self.sample([*known, "EXTRA", "PTS"], len(known) + 2)
            text = flat_body(headers, [self.row(headers) for _ in range(num_rows)])
        malformed = (
            None,
            "",
            "<html>",
            '{"message": "no"}',
            "[]",
            "7",
            text[:-4],
            text + "}",
        )
        return self.choice(malformed) if self.random() < 0.2 else text

    def row(self, headers: list[str]) -> list:
        cells = [self.cell(header) for header in headers]
        return (
            self.choice((cells[:-2], [*cells, 1], [])) if self.random() < 0.1 else cells
        )

    def cell(self, header: str) -> object:
        match header:
            case "GAME_ID":
                return self.maybe(*GAMES[:14], "new", "9" * 51)
            case "GAME_DATE":
                day = self.choice(DATES).isoformat()
                return self.maybe(
                    *[day] * 9, f"{day}T19:30:00", "2025-02-30", "2025-2-3", "soon"
                )
            case "TEAM_ID" | "TeamID":
                return self.identifier(TEAMS)
            case "PLAYER_ID":
                return self.identifier((*PLAYERS, 999))
            case "PLAYER_NAME":
                return self.maybe(*NAMES, "\U0001f3c0" * 100, "x" * 101)
            case "MATCHUP":
                return self.maybe(*MATCHUPS)
            case "WL":
                return self.maybe("W", "L", "w", "W ")
            case "Conference":
                return self.maybe("East", "West", "Far Far West")
        return self.number()
