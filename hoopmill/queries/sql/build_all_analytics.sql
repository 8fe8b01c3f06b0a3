SELECT table_name, league_id, season, count(*) AS rows_built
FROM (
    SELECT 'player_shooting_zones' AS table_name, league_id, season FROM {build_shooting_zones}
    UNION ALL SELECT 'playoff_upsets', league_id, season FROM {build_playoff_upsets}
    UNION ALL SELECT 'mvp_season_profiles', league_id, season FROM {build_mvp_profiles}
)
GROUP BY ALL
