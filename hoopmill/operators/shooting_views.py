"""Dashboard views of the shooting zones table. Each covers all players; filter it to show one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr

from hoopmill.functions.rounding import percent, round_scaled, whole_percent
from hoopmill.functions.text import format_url
from hoopmill.operators.image_links import HEADSHOT_TEMPLATE, LOGO_TEMPLATE
from hoopmill.operators.keys import LEAGUE_SEASON, LEAGUE_ZONE, PLAYER_SEASON
from hoopmill.operators.ordering import with_row_number, compute_percent_ranks
from hoopmill.operators.records import ZONES
from hoopmill.operators.teams import join_team_attributes
from hoopmill.sources.scratch import materialize

THREE_POINT_ZONES = ("Left Corner 3", "Right Corner 3", "Above the Break 3")


def player_directory(
    zones: DataFrame,
    teams: DataFrame,
    headshot_template: str = HEADSHOT_TEMPLATE,
    logo_template: str = LOGO_TEMPLATE,
) -> DataFrame:
    """Apply :func:`list_players` to the distinct players in the shooting zones table."""
    players = zones.select(
        "league_id", "player_id", "season", "player_name", "team_id"
    ).distinct()
    return list_players(players, teams, headshot_template, logo_template)


def list_players(
    players: DataFrame,
    teams: DataFrame,
    headshot_template: str = HEADSHOT_TEMPLATE,
    logo_template: str = LOGO_TEMPLATE,
) -> DataFrame:
    """The player-seasons with a listed team, numbered per league: newest season, then name."""
    players_with_teams = materialize(
        join_team_attributes(players, teams, "team_id", "inner", team_abbr="team_abbr")
    )
    order_by = [desc("season"), asc_nulls_last("player_name"), "player_id", "team_id"]
    return with_row_number(
        players_with_teams, ["league_id"], order_by, "list_position"
    ).select(
        "league_id",
        "list_position",
        "player_id",
        "season",
        "player_name",
        "team_id",
        "team_abbr",
        expr("concat(player_name, ' (', season, ')') AS label"),
        format_url(headshot_template, "player_id").alias("headshot"),
        format_url(logo_template, "team_id").alias("logo"),
    )


def format_zone_percentages(zones: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert zone fractions to percentages and add the FG% difference from the league average."""
    source_columns = {
        "attempt_pct": "zone_frequency",
        "fg_pct": "fg_pct",
        "league_fg_pct": "league_fg_pct",
        "league_attempt_pct": "league_attempt_share",
    }
    percentages = {
        name: percent(col(source)) for name, source in source_columns.items()
    }
    delta = round_scaled(percentages["fg_pct"] - percentages["league_fg_pct"], 1)
    return zones.select(
        "player_id",
        "season",
        "zone",
        "league_id",
        "fga",
        "fgm",
        *[value.alias(name) for name, value in percentages.items()],
        delta.alias("fg_pct_delta"),
        *extra_columns,
    )


def zone_profiles(zones: DataFrame) -> DataFrame:
    """Apply :func:`format_zone_percentages`, adding FG% percentile by league, season and zone."""
    percentiles = compute_percent_ranks(zones, LEAGUE_ZONE, "fg_pct").withColumn(
        "percentile", whole_percent(col("percent_rank"))
    )
    return format_zone_percentages(
        zones.join(percentiles, [*LEAGUE_ZONE, "fg_pct"], "left"), "percentile"
    )


def classify_shot_selection(profiles: DataFrame) -> DataFrame:
    """Classify each zone by volume (vs. an even split) and accuracy (vs. the league average)."""
    return profiles.withColumn(
        "high_volume", col("attempt_pct") >= 100 / len(ZONES)
    ).selectExpr(
        "player_id",
        "season",
        "zone",
        "attempt_pct",
        "fg_pct_delta",
        "fg_pct_delta >= 0 AS above_avg",
        """concat(CASE WHEN high_volume THEN 'high' WHEN NOT high_volume THEN 'low' END,
                  '_volume_',
                  CASE WHEN above_avg THEN 'above' WHEN NOT above_avg THEN 'below' END
           ) AS quadrant""",
    )


def player_cards(profiles: DataFrame) -> DataFrame:
    """Return each player-season's most used and most accurate zones, breaking ties by zone name."""
    top_zones = profiles.groupBy(*PLAYER_SEASON).agg(
        expr(
            "min(struct(attempt_pct IS NULL, -attempt_pct, zone, attempt_pct)) AS most_used"
        ),
        expr(
            "min(struct(fg_pct IS NULL, -fg_pct, zone, fg_pct, league_fg_pct, percentile)) AS best"
        ),
    )
    return top_zones.selectExpr(
        *PLAYER_SEASON,
        "most_used.zone AS primary_zone",
        "most_used.attempt_pct AS primary_attempt_pct",
        "best.zone AS best_zone",
        "best.fg_pct AS best_fg_pct",
        "best.league_fg_pct AS best_league_fg_pct",
        "best.percentile AS best_percentile",
    )


def pair_with_winners(zones: DataFrame, winners: DataFrame) -> DataFrame:
    """Pair each player with the MVP of the same league and season, for :func:`compare_players`."""
    players = zones.select("league_id", *PLAYER_SEASON).distinct()
    winner_ids = winners.selectExpr("league_id", "season", "player_id AS player_id_b")
    return (
        players.join(winner_ids, LEAGUE_SEASON)
        .filter("player_id <> player_id_b")
        .selectExpr(
            "league_id",
            "player_id AS player_id_a",
            "season AS season_a",
            "player_id_b",
            "season AS season_b",
        )
    )


def compare_players(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Two player-seasons side by side, in every zone that either of them has.

    ``pairs`` has ``player_id_a``, ``season_a``, ``player_id_b`` and ``season_b``, and its other
    columns are kept. If it has ``league_id``, only zones in that league count. A pair with an
    unknown side gives no rows.
    """
    league_keys = ["league_id"] if "league_id" in pairs.columns else []
    # A player-season has one row per zone, so it fits in a small map.
    zone_maps = profiles.groupBy(*league_keys, *PLAYER_SEASON).agg(
        expr(
            "map_from_entries(collect_list(struct(zone, struct(fg_pct, attempt_pct)))) AS zones"
        )
    )
    joined = pairs
    for side in ("a", "b"):
        renames = {name: f"{name}_{side}" for name in (*PLAYER_SEASON, "zones")}
        joined = joined.join(
            zone_maps.withColumnsRenamed(renames),
            [*league_keys, f"player_id_{side}", f"season_{side}"],
        )
    return joined.selectExpr(
        "*", "explode(array_union(map_keys(zones_a), map_keys(zones_b))) AS zone"
    ).selectExpr(
        *pairs.columns,
        "zone",
        "zones_a[zone].fg_pct AS fg_pct_a",
        "zones_b[zone].fg_pct AS fg_pct_b",
        "zones_a[zone].attempt_pct AS attempt_pct_a",
        "zones_b[zone].attempt_pct AS attempt_pct_b",
    )


def three_point_trend(zones: DataFrame) -> DataFrame:
    """Compute each player's three-point attempt rate per season, as a percentage."""
    return (
        zones.filter(col("zone").isin(*THREE_POINT_ZONES))
        .groupBy(*PLAYER_SEASON)
        .agg(percent(F.sum("zone_frequency")).alias("three_pt_rate"))
        .withColumn("seasons", count("*").over(Window.partitionBy("player_id")))
    )


def accuracy_range(zones: DataFrame) -> DataFrame:
    """Compute each league's exact 5th and 95th FG% percentiles, which bound the colour scale.

    Spark keeps a count per distinct value and ``fg_pct`` has three decimal places, so the
    aggregation state stays small regardless of league size.
    """
    return (
        zones.filter("fg_pct IS NOT NULL")
        .groupBy("league_id", "fg_pct")
        .count()
        .groupBy("league_id")
        .agg(
            expr("sum(count) AS value_count"),
            expr("percentile(double(fg_pct * 100), array(0.05, 0.95), count) AS ends"),
        )
        .selectExpr("league_id", "value_count", "ends[0] AS p05", "ends[1] AS p95")
    )
