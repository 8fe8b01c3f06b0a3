"""Load landed game responses into ``raw_games``, optionally limited to a date window."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from hoopmill.operators import landing, records, schedule
from hoopmill.operators.games import find_changed_games
from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.operators.merge import collapse, upsert
from hoopmill.plans import game_changes
from hoopmill.plans.common import parse_season_responses
from hoopmill.sources import tables
from hoopmill.sources.increments import LastWriteWins
from hoopmill.sources.scratch import materialize, stage
from hoopmill.sources.warehouse import Warehouse

# Adds ``window_start`` and ``window_end`` to rows that have a season and a fetch time.
AddWindow = Callable[[DataFrame], DataFrame]

FETCH_ORDER = ("ingested_at", "payload_id")
_FIRST_FETCH_COLUMNS = {
    "first_fetched_at": "timestamp_ntz",
    "first_payload_id": "bigint",
}
_NOT_EARLIER_CONDITION = (
    "struct(new.ingested_at, new.payload_id) >= struct(old.ingested_at, old.payload_id)"
)

# ``raw_games`` with the lineage columns written by batch loads and streams. ``payload_id``
# identifies the response that supplied the scores. The first-fetch columns identify the fetch that
# supplied the insert-only columns, and are null once those are final.
TRACKED_GAMES = replace(
    tables.RAW_GAMES,
    columns={
        **tables.RAW_GAMES.columns,
        "payload_id": "bigint",
        **_FIRST_FETCH_COLUMNS,
    },
    optional=("payload_id", *_FIRST_FETCH_COLUMNS),
)
_INSERT_ONLY_COLUMNS = (*TRACKED_GAMES.fixed, *_FIRST_FETCH_COLUMNS)


@dataclass(frozen=True)
class SeasonResult:
    """The backfill result for one season, across all leagues."""

    season: str
    first_day: date | None = None
    last_day: date | None = None
    games_loaded: int = 0
    error: str | None = None


@dataclass(frozen=True)
class GameLoad:
    """The result of a completed game load.

    Attributes:
        requests: The input game payloads.
        fetched: The paired games parsed from them, with window bounds and an ``in_window`` flag.
        before: :data:`TRACKED_GAMES` before the load.
        stored: ``raw_games`` as read back after the load.
        seasons: The result for each season; only set for backfills.
    """

    requests: DataFrame
    fetched: DataFrame
    before: DataFrame
    stored: DataFrame
    seasons: tuple[SeasonResult, ...] = ()

    @property
    def success(self) -> bool:
        """Whether no season failed."""
        return all(result.error is None for result in self.seasons)

    @property
    def total_games(self) -> int:
        """The number of games a backfill loaded across all seasons."""
        return sum(result.games_loaded for result in self.seasons)

    def written(self) -> DataFrame:
        """Return the games the load wrote, with ``action`` set to ``inserted`` or ``updated``."""
        game_ids = self.fetched.filter("in_window").select("game_id").distinct()
        existing = self.before.join(game_ids, "game_id", "left_semi")
        return preview_game_upserts(
            existing, get_latest_fetches(self.fetched.filter("in_window"))
        )

    def report(self) -> DataFrame:
        """Count the fetched, loaded, new and stored games per requested league and season."""
        load_counts = (
            self.fetched.groupBy(*LEAGUE_SEASON, "game_id")
            .agg(expr("bool_or(in_window) AS loaded"))
            .join(self.before.selectExpr("game_id", "true AS known"), "game_id", "left")
            .groupBy(*LEAGUE_SEASON)
            .agg(
                expr("count(*) AS games_fetched"),
                expr("count_if(loaded) AS games_loaded"),
                expr("count_if(loaded AND known IS NULL) AS games_new"),
            )
        )
        stored_counts = self.stored.groupBy(*LEAGUE_SEASON).agg(
            expr("count(*) AS games_stored")
        )
        return (
            self.requests.select(*LEAGUE_SEASON)
            .distinct()
            .join(load_counts, LEAGUE_SEASON, "left")
            .join(stored_counts, LEAGUE_SEASON, "left")
            .fillna(0)
        )


def load_games(warehouse: Warehouse, payloads: DataFrame) -> GameLoad:
    """Load all landed games. Later fetches only update scores and status."""
    return store_games(
        warehouse, payloads, parse_windowed_games(payloads, schedule.with_open_window)
    )


def load_recent_games(
    warehouse: Warehouse, payloads: DataFrame, days_back: int = schedule.DAYS_BACK
) -> GameLoad:
    """Run the routine incremental load, looking back ``days_back`` days from each fetch."""
    add_window = partial(schedule.with_recent_window, days_back=days_back)
    return store_games(
        warehouse, payloads, materialize(parse_windowed_games(payloads, add_window))
    )


def materialize_raw_games(warehouse: Warehouse) -> None:
    """Write ``raw_games`` to the warehouse if it is not already stored there.

    Incremental updates rely on table versions, which only stored tables have.
    """
    if not warehouse.holds(TRACKED_GAMES):
        warehouse.replace(TRACKED_GAMES, warehouse.read(TRACKED_GAMES))


def filter_game_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads from the games endpoint."""
    return payloads.filter(col("endpoint") == landing.GAME_SIDES)


def parse_windowed_games(payloads: DataFrame, add_window: AddWindow) -> DataFrame:
    """Parse paired games with an ``in_window`` flag, nulling ``raw_data`` outside the window."""
    in_window = (
        "(game_date BETWEEN window_start AND window_end) IS NOT FALSE AS in_window"
    )
    games = add_window(
        records.parse_paired_games(parse_season_responses(payloads))
    ).selectExpr("*", in_window)
    return games.withColumn("raw_data", expr("if(in_window, raw_data, NULL)"))


def store_games(
    warehouse: Warehouse,
    payloads: DataFrame,
    fetched: DataFrame,
    seasons: tuple[SeasonResult, ...] = (),
) -> GameLoad:
    """Upsert the games from :func:`parse_windowed_games` that fall within their window."""
    before = warehouse.read(TRACKED_GAMES)
    merge_games(warehouse, to_tracked_fetches(fetched.filter("in_window")))
    stored = warehouse.read(tables.RAW_GAMES)
    return GameLoad(filter_game_payloads(payloads), fetched, before, stored, seasons)


def to_tracked_fetches(paired_games: DataFrame) -> DataFrame:
    """Convert each fetch of a game to the :data:`TRACKED_GAMES` schema."""
    tracked = paired_games.selectExpr(
        "*",
        "fetched_at AS ingested_at",
        "fetched_at AS first_fetched_at",
        "payload_id AS first_payload_id",
    )
    return tracked.selectExpr(*TRACKED_GAMES.columns)


def get_latest_fetches(paired_games: DataFrame) -> DataFrame:
    """Deduplicate to the latest fetch of each game, in the :data:`TRACKED_GAMES` schema.

    Insert-only columns come from the game's earliest fetch.
    """
    return _collapse_versions(to_tracked_fetches(paired_games), *_FIRST_FETCH_COLUMNS)


def merge_games(
    warehouse: Warehouse, fetches: DataFrame, provisional: bool = False
) -> None:
    """Merge the output of :func:`to_tracked_fetches` into ``raw_games``.

    The latest fetch determines scores and status. A batch load never changes an existing game's
    insert-only columns, and finalizes those of a new game. A stream can receive fetches out of
    order, so the values it writes are ``provisional``: a late-arriving earlier fetch replaces them.

    All batch loads and the stream use this function, so it also logs the changed games for the
    downstream tables.
    """

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        existing = stored.withColumn("yields", lit(False))
        combined = existing.unionByName(
            incoming.withColumn("yields", lit(not provisional))
        )
        return _collapse_versions(
            combined, "yields", *_FIRST_FETCH_COLUMNS, *FETCH_ORDER
        )

    if not provisional:
        null_columns = {
            name: lit(None).cast(dtype) for name, dtype in _FIRST_FETCH_COLUMNS.items()
        }
        fetches = fetches.withColumns(null_columns)
    fetches = stage(fetches, "fetches")
    watermark = None
    if game_changes.has_incremental_consumers(warehouse):
        existing = warehouse.read_matching(
            TRACKED_GAMES, fetches, TRACKED_GAMES.key, _hash_source_rows
        )
        existing = stage(existing, "known")
        watermark = game_changes.log_changes(
            warehouse,
            find_changed_games(existing, merge(existing, _hash_source_rows(fetches))),
        )
    # Provisional fetches of a game differ in their first-fetch columns, so last-write-wins would
    # resolve few of them.
    rule = (
        None
        if provisional
        else LastWriteWins(FETCH_ORDER, agreeing=_INSERT_ONLY_COLUMNS)
    )
    warehouse.update(
        TRACKED_GAMES, fetches, merge, watermark, is_staged=True, rule=rule
    )


def preview_game_upserts(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the games that loading ``fetches`` would insert or update, with their merged values."""
    merged = upsert(stored, fetches, TRACKED_GAMES, _NOT_EARLIER_CONDITION)
    return merged.filter("action IN ('inserted', 'updated')").drop(
        *TRACKED_GAMES.optional
    )


def _hash_source_rows(games: DataFrame) -> DataFrame:
    """Replace ``raw_data`` with its hash, which is sufficient for change detection."""
    return games.withColumn("raw_data", xxhash64("raw_data"))


def _collapse_versions(versions: DataFrame, *first_fetch_order: str) -> DataFrame:
    return collapse(
        versions,
        TRACKED_GAMES.key,
        FETCH_ORDER,
        _INSERT_ONLY_COLUMNS,
        first_fetch_order,
    )
