WITH kept AS (
    FROM {ingest_games}
    WHERE home_team_id NOT BETWEEN 9000000001 AND 9000000018
      AND away_team_id NOT BETWEEN 9000000001 AND 9000000018
)
SELECT * FROM (WITH raw_games AS (FROM kept) FROM {calculate_team_stats})
