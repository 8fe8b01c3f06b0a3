WITH changed AS (
    SELECT * EXCLUDE (ingested_at) FROM {ingest_games}
    EXCEPT
    SELECT * EXCLUDE (ingested_at, raw_data) FROM raw_games
), written AS (
    SELECT 'games' AS origin, season, count(*) AS changed_games FROM changed GROUP BY season
    UNION ALL
    SELECT DISTINCT 'standings', season, NULL FROM {project_standings} WHERE team_id IS NOT NULL
), derived(table_name, origin) AS (
    VALUES ('games', 'games'), ('team_stats', 'games'), ('player_shooting_zones', 'shots'),
           ('playoff_upsets', 'standings'), ('mvp_season_profiles', 'standings')
)
SELECT table_name, if(season IS NULL, 'current', 'outdated') AS state, season, changed_games
FROM derived LEFT JOIN written USING (origin)
