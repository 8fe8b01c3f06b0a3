WITH keys(table_name, key) AS (
    SELECT 'teams', [team_id::VARCHAR] FROM teams
    UNION ALL SELECT 'mvp_winners', [league_id::VARCHAR, season] FROM mvp_winners
    UNION ALL SELECT 'raw_games', [game_id] FROM raw_games
    UNION ALL SELECT 'raw_season_standings', [team_id::VARCHAR, season] FROM raw_season_standings
    UNION ALL SELECT 'raw_playoff_games', [game_id, team_id::VARCHAR] FROM raw_playoff_games
    UNION ALL SELECT 'raw_player_season_stats', [player_id::VARCHAR, season]
              FROM raw_player_season_stats
    UNION ALL SELECT 'raw_shot_zone_splits', [player_id::VARCHAR, season, zone]
              FROM raw_shot_zone_splits
), listed(table_name) AS (
    VALUES ('teams'), ('mvp_winners'), ('raw_games'), ('raw_season_standings'),
           ('raw_playoff_games'), ('raw_player_season_stats'), ('raw_shot_zone_splits')
)
SELECT table_name,
       count(key) AS row_count,
       count(key) FILTER (NOT filled) AS null_keys,
       count(key) FILTER (filled) - count(DISTINCT key) FILTER (filled) AS repeated_keys
FROM listed LEFT JOIN (SELECT *, list_count(key) = len(key) AS filled FROM keys) USING (table_name)
GROUP BY table_name
