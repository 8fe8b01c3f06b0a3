WITH flags AS (
    SELECT 'raw_games' AS table_name, league_id, season,
           COLUMNS(['home_team_score', 'away_team_score', 'game_status', 'raw_data']) IS NULL
    FROM raw_games
    UNION ALL BY NAME
    SELECT 'raw_season_standings' AS table_name, league_id, season,
           COLUMNS(* EXCLUDE (team_id, league_id, season, ingested_at)) IS NULL
    FROM raw_season_standings
    UNION ALL BY NAME
    SELECT 'raw_playoff_games' AS table_name, league_id, season,
           COLUMNS(['opponent_team_id', 'matchup', 'win_loss', 'pts', 'raw_data']) IS NULL
    FROM raw_playoff_games
    UNION ALL BY NAME
    SELECT 'raw_player_season_stats' AS table_name, league_id, season,
           COLUMNS(* EXCLUDE (player_id, league_id, season, ingested_at,
                              player_efficiency_rating, win_shares)) IS NULL
    FROM raw_player_season_stats
    UNION ALL BY NAME
    SELECT 'raw_shot_zone_splits' AS table_name, league_id, season,
           COLUMNS(['player_name', 'fga', 'fgm', 'fg_pct', 'raw_data']) IS NULL
    FROM raw_shot_zone_splits
), cells AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name, league_id, season))
    INTO NAME column_name VALUE is_missing
), checked AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name LIKE 'raw_%' AND table_name <> 'raw_team_stats'
      AND column_name NOT IN ('game_id', 'player_id', 'league_id', 'season', 'zone', 'game_date',
                              'home_team_id', 'away_team_id', 'ingested_at',
                              'player_efficiency_rating', 'win_shares')
      AND (column_name <> 'team_id' OR table_name = 'raw_player_season_stats')
)
SELECT league_id, season, table_name, column_name, count(is_missing) AS row_count,
       count(*) FILTER (is_missing) AS missing, missing / nullif(row_count, 0) AS missing_share,
       CASE WHEN row_count = 0 THEN 'no_rows'
            WHEN 20 * missing > row_count THEN 'too_many_missing'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT league_id, season FROM flags)
CROSS JOIN checked
LEFT JOIN cells USING (league_id, season, table_name, column_name)
GROUP BY league_id, season, table_name, column_name
