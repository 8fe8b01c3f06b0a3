WITH earlier AS MATERIALIZED {derived_rows},
loaded_games AS MATERIALIZED {ingest_games},
standings AS MATERIALIZED {ingest_standings},
playoffs AS MATERIALIZED {ingest_playoff_games},
players AS MATERIALIZED {merged_player_seasons},
splits AS MATERIALIZED {merged_shot_zones},
fresh AS (
    WITH raw_games AS (FROM loaded_games),
    raw_season_standings AS (FROM standings),
    raw_playoff_games AS (FROM playoffs),
    raw_player_season_stats AS (FROM players),
    raw_shot_zone_splits AS (FROM splits)
    FROM {derived_rows}
)
SELECT table_name, league_id, season,
       count(*) FILTER (earlier.content IS NULL) AS missing,
       count(*) FILTER (fresh.content IS NULL) AS orphaned,
       count(*) FILTER (earlier.content <> fresh.content) AS outdated,
       count(*) FILTER (earlier.content = fresh.content) AS unchanged,
       missing + orphaned + outdated > 0 AS stale,
       count(fresh.content) AS rows_after
FROM earlier FULL JOIN fresh USING (table_name, league_id, season, row_key)
GROUP BY table_name, league_id, season
