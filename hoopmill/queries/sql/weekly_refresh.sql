WITH standings AS MATERIALIZED {ingest_standings},
playoffs AS MATERIALIZED {ingest_playoff_games},
players AS MATERIALIZED {merged_player_seasons},
splits AS MATERIALIZED {merged_shot_zones}
SELECT * FROM (
    WITH raw_season_standings AS (FROM standings),
    raw_playoff_games AS (FROM playoffs),
    raw_player_season_stats AS (FROM players),
    raw_shot_zone_splits AS (FROM splits),
    built AS (
        SELECT league_id,
               sum(rows_built) FILTER (table_name = 'player_shooting_zones') AS zone_rows,
               sum(rows_built) FILTER (table_name = 'playoff_upsets') AS upset_rows,
               sum(rows_built) FILTER (table_name = 'mvp_season_profiles') AS profile_rows
        FROM {build_all_analytics}
        GROUP BY league_id
    ), verdicts AS (
        SELECT league_id, count(*) FILTER (NOT passed) AS failed_checks,
               list_sort(list(printf('%s.%s: %d failed of %d', table_name, check_name,
                                     records_failed, records_checked)) FILTER (NOT passed)
               ) AS entries
        FROM {analytics_quality_checks}
        GROUP BY league_id
    )
    SELECT league_id,
           (SELECT count(*) FROM standings t WHERE t.league_id = v.league_id) AS standings_rows,
           (SELECT count(*) FROM playoffs t WHERE t.league_id = v.league_id) AS playoff_rows,
           (SELECT count(*) FROM players t WHERE t.league_id = v.league_id) AS player_rows,
           (SELECT count(*) FROM splits t WHERE t.league_id = v.league_id) AS split_rows,
           coalesce(zone_rows, 0)::BIGINT AS zones_built,
           coalesce(upset_rows, 0)::BIGINT AS upsets_built,
           coalesce(profile_rows, 0)::BIGINT AS profiles_built,
           failed_checks,
           if(failed_checks = 0, 'success', 'failed') AS status,
           'Data quality checks failed: ' || array_to_string(entries, '; ') AS error_message
    FROM verdicts v LEFT JOIN built USING (league_id)
)
