WITH zones AS {build_shooting_zones},
upsets AS {build_playoff_upsets},
profiles AS {build_mvp_profiles},
conferences AS (
    SELECT league_id, season, count(*) AS top_seeds
    FROM {top_seeds}
    GROUP BY league_id, season, conference
), judged(subject, league_id, season, broken) AS (
    SELECT 'player_shooting_zones', league_id, season,
           [('.fg_pct_in_range', fg_pct < 0 OR fg_pct > 1),
            ('.key_columns_not_null', player_id IS NULL OR season IS NULL OR zone IS NULL)]
    FROM zones
    UNION ALL
    SELECT 'playoff_upsets', league_id, season, [('.opponent_resolved', lower_seed_team_id IS NULL)]
    FROM upsets
    UNION ALL
    SELECT 'mvp_season_profiles', league_id, season,
           [('.ts_pct_in_range', ts_pct < 0 OR ts_pct > 1),
            ('.key_columns_not_null', player_id IS NULL OR points_per_game IS NULL)]
    FROM profiles
    UNION ALL
    SELECT 'conferences', league_id, season, [('.one_top_seed_per_conference', top_seeds > 1)]
    FROM conferences
    UNION ALL SELECT 'top_seeds', league_id, season, [] FROM {top_seeds}
    UNION ALL SELECT 'raw_season_standings', league_id, season, [] FROM raw_season_standings
    UNION ALL SELECT 'mvp_winners', league_id, season, [] FROM mvp_winners
)
SELECT if(subject IN ('conferences', 'top_seeds'), 'raw_season_standings', subject) AS table_name,
       league_id, season, subject || finding[1] AS measure, count(*) FILTER (finding[2]) AS value
FROM (SELECT *, unnest(list_append(broken, ('', true))) AS finding FROM judged)
GROUP BY ALL
