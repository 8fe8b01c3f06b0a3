WITH invalid AS (SELECT unnest(range(9000000001, 9000000019))),
kept AS (
    FROM raw_games WHERE home_team_id NOT IN (FROM invalid) AND away_team_id NOT IN (FROM invalid)
), counts(table_name, rows_before, rows_deleted) AS (
    SELECT 'teams', count(*), count(*) FILTER (team_id IN (FROM invalid)) FROM teams
    UNION ALL
    SELECT 'raw_games', count(*), count(*) - (SELECT count(*) FROM kept) FROM raw_games
    UNION ALL
    SELECT 'games', count(*), count(*) FILTER (game_id NOT IN (SELECT game_id FROM kept))
    FROM {process_games}
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
UNION ALL
SELECT 'team_stats', count(*), count(*) FILTER (team_id IN (FROM invalid)),
       (WITH raw_games AS (FROM kept) SELECT count(*) FROM {calculate_team_stats})
FROM {calculate_team_stats}
