"""End-to-end rebuild, refresh, export and publishing pipelines."""

from pyspark.sql import DataFrame, SparkSession

from hoopmill.operators import image_links, playoff_views
from hoopmill.plans import analytics, loads, maintenance, publishing, refresh
from hoopmill.queries import awards, playoffs
from hoopmill.sources import tables
from hoopmill.sources.scratch import materialize
from hoopmill.sources.warehouse import Warehouse, read_table


def build_all_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three analytics tables and return their row counts per league and season."""
    return analytics.build_analytics(Warehouse.scratch(spark, data_dir)).sizes()


def rebuild_changed_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load standings, rebuild stale analytics and report row counts and affected seasons."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.import_tables(warehouse, set().union(*analytics.TABLE_INPUTS.values()))
    analytics.build_analytics(warehouse)
    loads.load_standings(warehouse, read_table(spark, data_dir, tables.API_PAYLOADS))
    return analytics.build_analytics(warehouse, changed_only=True).report()


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, rebuild and run the quality gate, returning row counts and gate status per league."""
    payloads = read_table(spark, data_dir, tables.API_PAYLOADS)
    return refresh.refresh(Warehouse.scratch(spark, data_dir), payloads)


def season_refresh(
    spark: SparkSession, data_dir: str, season: str = "2024-25"
) -> DataFrame:
    """Refresh one season and return each league's row counts and gate status over all seasons."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.replace(
        tables.RAW_PLAYOFF_GAMES, warehouse.read(tables.RAW_PLAYOFF_GAMES)
    )
    analytics.build_analytics(warehouse)
    return refresh.refresh(
        warehouse, read_table(spark, data_dir, tables.API_PAYLOADS), [season]
    )


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dashboard snapshot of the analytics and lookup tables and return row counts."""
    return publishing.export_snapshot(
        Warehouse.scratch(spark, data_dir), Warehouse.scratch(spark)
    )


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve dashboard views using only a snapshot and return their row counts."""
    snapshot = Warehouse.scratch(spark)
    publishing.export_snapshot(Warehouse.scratch(spark, data_dir), snapshot)
    return publishing.publish_views(snapshot)


def board_image_links(
    spark: SparkSession,
    data_dir: str,
    logo_template: str = image_links.LOGO_TEMPLATE,
    headshot_template: str = image_links.HEADSHOT_TEMPLATE,
) -> DataFrame:
    """Build logo and headshot URLs for each row of the two playoff boards and the MVP board."""
    upsets = materialize(playoffs.upset_board(spark, data_dir))
    mvp_winners = awards.mvp_board(spark, data_dir)
    return image_links.union_image_links(
        image_links.add_upset_board_links(upsets, logo_template),
        image_links.add_upsetting_team_links(
            playoff_views.upsetting_teams(upsets), logo_template
        ),
        image_links.add_mvp_board_links(mvp_winners, logo_template, headshot_template),
    )
