"""Correct data entry errors in the award winners and rebuild the MVP profiles."""

from pyspark.sql import DataFrame

from hoopmill.operators.keys import LEAGUE_SEASON
from hoopmill.plans.analytics import build_analytics, derive_analytics_table
from hoopmill.plans.dimensions import correct_winners
from hoopmill.plans.loads import load_player_seasons
from hoopmill.sources import tables
from hoopmill.sources.warehouse import Warehouse

_COMPARED_COLUMNS = ("points_per_game", "ts_pct", "team_wins")


def repair_profiles(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Load landed player seasons, reconcile winners by name, then rebuild and check the profiles.

    Returns each winner with its correction ``status`` and the ``action`` taken on its profile:
    ``missing``, ``added``, ``replaced`` (by a different player), ``updated`` or ``unchanged``.
    Every stage is idempotent, so an interrupted repair can be rerun safely.
    """
    profiles_table = tables.MVP_PROFILES
    winners_table = tables.MVP_WINNERS
    if not warehouse.has(profiles_table):
        uncorrected_profiles = derive_analytics_table(profiles_table, warehouse.read)[
            profiles_table
        ]
        warehouse.replace_all(
            {
                winners_table: warehouse.read(winners_table),
                profiles_table: uncorrected_profiles,
            }
        )
    old_profiles = warehouse.read(profiles_table).selectExpr(
        *LEAGUE_SEASON, "struct(*) AS old"
    )

    load_player_seasons(warehouse, payloads)
    corrected = correct_winners(warehouse)
    build_analytics(warehouse, [profiles_table])
    new_profiles = warehouse.read(profiles_table).selectExpr(
        *LEAGUE_SEASON, "struct(*) AS new"
    )

    joined = corrected.join(old_profiles, LEAGUE_SEASON, "left").join(
        new_profiles, LEAGUE_SEASON, "left"
    )
    return joined.selectExpr(
        *LEAGUE_SEASON,
        "player_id",
        "typed_player_id",
        "status",
        """CASE WHEN new IS NULL THEN 'missing'
                WHEN old IS NULL THEN 'added'
                WHEN old.player_id <> new.player_id THEN 'replaced'
                WHEN old <> new THEN 'updated'
                ELSE 'unchanged' END AS action""",
        *[
            f"{version}.{name} AS {version}_{name}"
            for name in _COMPARED_COLUMNS
            for version in ("old", "new")
        ],
    )
