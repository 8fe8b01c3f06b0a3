WITH splits AS MATERIALIZED {merged_shot_zones},
players AS MATERIALIZED {merged_player_seasons},
landed AS (
    SELECT 'raw_shot_zone_splits' AS table_name, player_id, season, zone, fetched_at AS ingested_at
    FROM {unpivot_shot_zones}
    UNION
    SELECT 'raw_player_season_stats', player_id, season, 'all', fetched_at
    FROM {project_player_seasons}
), typed AS (
    WITH raw_shot_zone_splits AS (FROM splits), raw_player_season_stats AS (FROM players)
    SELECT 'raw_shot_zone_splits' AS table_name, player_id, season, zone, league_id, team_id,
           NULL AS fga_per_game, NULL AS fta_per_game, ingested_at
    FROM {splits_with_team}
    UNION ALL
    SELECT 'raw_player_season_stats', player_id, season, 'all', league_id, team_id, fga, fta,
           ingested_at
    FROM {player_attempts}
)
SELECT typed.* EXCLUDE (ingested_at), if(landed.season IS NULL, 'backfill', 'load') AS filled_by
FROM typed LEFT JOIN landed USING (table_name, player_id, season, zone, ingested_at)
