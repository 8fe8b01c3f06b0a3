WITH loaded AS {ingest_games}
SELECT * FROM (WITH raw_games AS (FROM loaded) FROM {calculate_team_stats})
