-- Every row of the five derived tables, with its key and its whole content as text.
SELECT 'games' AS table_name, league_id, season, game_id AS row_key, to_json(t)::VARCHAR AS content
FROM {process_games} t
UNION ALL
SELECT 'team_stats', league_id, season, team_id || ' ' || stat_date, to_json(t)::VARCHAR
FROM {calculate_team_stats} t
UNION ALL
SELECT 'player_shooting_zones', league_id, season, player_id || ' ' || zone, to_json(t)::VARCHAR
FROM {build_shooting_zones} t
UNION ALL
SELECT 'playoff_upsets', league_id, season, higher_seed_team_id::VARCHAR, to_json(t)::VARCHAR
FROM {build_playoff_upsets} t
UNION ALL
SELECT 'mvp_season_profiles', league_id, season, '', to_json(t)::VARCHAR FROM {build_mvp_profiles} t
