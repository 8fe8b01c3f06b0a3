WITH zones AS {build_shooting_zones},
upsets AS {build_playoff_upsets},
profiles AS {build_mvp_profiles},
seeds AS {top_seeds},
checks(id, table_name, check_name) AS (VALUES
    (1, 'player_shooting_zones', 'fg_pct_in_range'),
    (2, 'player_shooting_zones', 'key_columns_not_null'),
    (3, 'playoff_upsets', 'opponent_resolved'),
    (4, 'playoff_upsets', 'row_count_matches_expected'),
    (5, 'playoff_upsets', 'one_top_seed_per_conference'),
    (6, 'mvp_season_profiles', 'ts_pct_in_range'),
    (7, 'mvp_season_profiles', 'key_columns_not_null'),
    (8, 'mvp_season_profiles', 'row_count_matches_expected')
), findings(id, league_id, checked, failed) AS (
    SELECT 1, league_id, 1, (fg_pct < 0 OR fg_pct > 1)::INT FROM zones
    UNION ALL SELECT 2, league_id, 1, (player_id IS NULL OR season IS NULL OR zone IS NULL)::INT
              FROM zones
    UNION ALL SELECT 3, league_id, 1, (lower_seed_team_id IS NULL)::INT FROM upsets
    UNION ALL SELECT 4, league_id, 1, 1 FROM upsets
    UNION ALL SELECT 4, league_id, 0, -1 FROM seeds
    UNION ALL SELECT 5, league_id, 1, (count(*) > 1)::INT
              FROM seeds GROUP BY league_id, season, conference
    UNION ALL SELECT 6, league_id, 1, (ts_pct < 0 OR ts_pct > 1)::INT FROM profiles
    UNION ALL SELECT 7, league_id, 1,
                     (season IS NULL OR player_id IS NULL OR points_per_game IS NULL)::INT
              FROM profiles
    UNION ALL SELECT 8, league_id, 1, 1 FROM profiles
    UNION ALL SELECT 8, league_id, 0, -1 FROM mvp_winners
), totals AS (
    SELECT league_id, table_name, check_name,
           coalesce(sum(checked), 0)::BIGINT AS records_checked,
           abs(coalesce(sum(failed), 0))::BIGINT AS records_failed
    FROM (SELECT DISTINCT league_id, checks.* FROM teams, checks)
    LEFT JOIN findings USING (league_id, id)
    GROUP BY ALL
)
SELECT league_id, table_name, check_name, records_failed = 0 AS passed,
       records_checked, records_failed,
       coalesce(printf('%.3f', records_failed / nullif(records_checked, 0))::DOUBLE, 0)
           AS failure_rate
FROM totals
