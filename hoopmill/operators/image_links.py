"""Logo and headshot URLs for the dashboard. Each URL is derived from the team or player id only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hoopmill.functions.text import format_url

# Placeholder defaults: pass the URL templates for your own image host.
HEADSHOT_TEMPLATE = "https://img.example.invalid/players/{id}.png"
LOGO_TEMPLATE = "https://img.example.invalid/teams/{id}.svg"


def add_upset_board_links(
    board: DataFrame, logo_template: str = LOGO_TEMPLATE
) -> DataFrame:
    """Add the top seed's ``logo`` URL and the ``opponent_logo`` URL."""
    id_columns = {"logo": "seed_team_id", "opponent_logo": "opponent_team_id"}
    return board.withColumns(
        {
            name: format_url(logo_template, id_column)
            for name, id_column in id_columns.items()
        }
    )


def add_upsetting_team_links(
    teams: DataFrame, logo_template: str = LOGO_TEMPLATE
) -> DataFrame:
    """Add each team's ``logo`` URL."""
    return teams.withColumn("logo", format_url(logo_template, "opponent_team_id"))


def add_mvp_board_links(
    board: DataFrame,
    logo_template: str = LOGO_TEMPLATE,
    headshot_template: str = HEADSHOT_TEMPLATE,
) -> DataFrame:
    """Add each winner's ``headshot`` URL and team ``logo`` URL."""
    return board.withColumns(
        {
            "logo": format_url(logo_template, "team_id"),
            "headshot": format_url(headshot_template, "player_id"),
        }
    )


def union_image_links(
    upset_board: DataFrame, upsetting_teams: DataFrame, mvp_board: DataFrame
) -> DataFrame:
    """Union the image links of the three boards, filling missing link columns with null."""

    def select_links(board_name: str, board: DataFrame, *columns: str) -> DataFrame:
        return board.select(
            lit(board_name).alias("board"), "league_id", *map(expr, columns)
        )

    upset_links = select_links(
        "upset_board",
        upset_board,
        "season",
        "seed_team_id AS team_id",
        "logo",
        "opponent_logo",
    )
    team_links = select_links(
        "upsetting_teams",
        upsetting_teams,
        "'all' AS season",
        "opponent_team_id AS team_id",
        "logo",
    )
    mvp_links = select_links(
        "mvp_board", mvp_board, "season", "team_id", "logo", "headshot"
    )
    playoff_links = upset_links.unionByName(team_links, allowMissingColumns=True)
    return playoff_links.unionByName(mvp_links, allowMissingColumns=True)
