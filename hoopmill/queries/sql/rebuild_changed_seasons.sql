WITH standings AS MATERIALIZED {ingest_standings}
SELECT *,
       table_name <> 'player_shooting_zones'
       AND season IN (SELECT season FROM {project_standings} WHERE team_id IS NOT NULL) AS rebuilt
FROM (WITH raw_season_standings AS (FROM standings) FROM {build_all_analytics})
