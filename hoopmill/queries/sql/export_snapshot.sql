SELECT 'player_shooting_zones' AS table_name, count(*) AS row_count FROM {build_shooting_zones}
UNION ALL SELECT 'playoff_upsets', count(*) FROM {build_playoff_upsets}
UNION ALL SELECT 'mvp_season_profiles', count(*) FROM {build_mvp_profiles}
UNION ALL SELECT 'mvp_winners', count(*) FROM mvp_winners
UNION ALL SELECT 'teams', count(*) FROM teams
