"""Publish the analytics for dashboards as a self-contained snapshot and views derived from it.

A snapshot is itself a warehouse, so a reader can switch between it and the live tables by
changing only the root directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hoopmill.concurrency import run_concurrently
from hoopmill.operators import award_views, playoff_views, shooting_views
from hoopmill.plans import freshness, typed_fields
from hoopmill.plans.analytics import ANALYTICS_TABLES, derive_analytics_table
from hoopmill.plans.common import count_rows_by_table
from hoopmill.sources import tables
from hoopmill.sources.tables import Table
from hoopmill.sources.warehouse import Warehouse

SNAPSHOT_TABLES = (*ANALYTICS_TABLES, tables.MVP_WINNERS, tables.TEAMS)


def export_snapshot(live: Warehouse, snapshot: Warehouse) -> DataFrame:
    """Overwrite the five snapshot tables and return their row counts, read back after the write.

    An analytics table not yet built in ``live`` is derived from its raw tables. If any write
    fails, the previous snapshot is left unchanged. Analytics tables are exported incrementally:
    only seasons written since the last export are copied.
    """
    lags = {
        table: freshness.lag(snapshot, table, [table], origin=live)
        for table in ANALYTICS_TABLES
        if live.season_stamps(table) is not None
    }
    seasons = {
        table: lags[table].seasons if table in lags else None
        for table in SNAPSHOT_TABLES
    }

    def read_or_derive(table: Table) -> DataFrame:
        if table in ANALYTICS_TABLES and not live.has(table):
            return derive_analytics_table(table, partial(typed_fields.read, live))[
                table
            ]
        return live.read(table, seasons[table])

    table_dfs = {
        table: read_or_derive(table)
        for table in SNAPSHOT_TABLES
        if seasons[table] != []
    }
    markers = {table: lag.mark_after() for table, lag in lags.items()}
    snapshot.replace_all(table_dfs, seasons, markers)
    return count_rows_by_table(
        {table.name: snapshot.read(table) for table in SNAPSHOT_TABLES}
    )


def publish_views(snapshot: Warehouse) -> DataFrame:
    """Overwrite the snapshot's materialized views and return their row counts.

    Six views are computed from the snapshot tables, and six more from those persisted views.
    """
    zones, outcomes, profiles, winners, teams = map(snapshot.read, SNAPSHOT_TABLES)
    views = _write_views(
        snapshot,
        player_directory=partial(shooting_views.player_directory, zones, teams),
        player_zone_profiles=partial(shooting_views.zone_profiles, zones),
        three_point_trend=partial(shooting_views.three_point_trend, zones),
        fg_pct_range=partial(shooting_views.accuracy_range, zones),
        upset_board=partial(playoff_views.upset_board, outcomes, teams),
        mvp_board=partial(award_views.mvp_board, profiles, winners, teams),
    )
    upset_board = views["upset_board"]
    views |= _write_views(
        snapshot,
        player_cards=partial(
            shooting_views.player_cards, views["player_zone_profiles"]
        ),
        upset_summary=partial(playoff_views.upset_summary, upset_board, teams),
        upsetting_teams=partial(playoff_views.upsetting_teams, upset_board),
        upset_rate_by_season=partial(playoff_views.upset_rates, upset_board, "season"),
        upset_rate_by_conference=partial(
            playoff_views.upset_rates, upset_board, "conference"
        ),
        mvp_era_index=partial(award_views.era_index, views["mvp_board"]),
    )
    return count_rows_by_table(views, "view_name")


def _write_views(
    snapshot: Warehouse, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    def write_view(name: str) -> DataFrame:
        df = builders[name]()
        return snapshot.replace(Table(name, dict(df.dtypes)), df)

    view_dfs = run_concurrently(
        snapshot.spark, *[partial(write_view, name) for name in builders]
    )
    return dict(zip(builders, view_dfs, strict=True))
