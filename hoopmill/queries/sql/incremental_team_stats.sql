WITH earlier AS {calculate_team_stats}, later AS {game_history_refresh}, changed AS (
    SELECT DISTINCT unnest([home_team_id, away_team_id]) AS team_id, season
    FROM (
        SELECT * EXCLUDE (ingested_at) FROM {ingest_games}
        EXCEPT
        SELECT * EXCLUDE (ingested_at, raw_data) FROM raw_games
    )
), compared AS (
    SELECT *, 'unchanged' AS action FROM (FROM later INTERSECT FROM earlier)
    UNION ALL
    SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier)
    SEMI JOIN earlier USING (team_id, stat_date)
    UNION ALL
    SELECT *, 'inserted' FROM later ANTI JOIN earlier USING (team_id, stat_date)
    UNION ALL
    SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (team_id, stat_date)
)
SELECT compared.*, changed.team_id IS NOT NULL AS touched
FROM compared LEFT JOIN changed USING (team_id, season)
