WITH loaded AS MATERIALIZED {ingest_games}, changed AS (
    SELECT * EXCLUDE (ingested_at) FROM loaded
    EXCEPT
    SELECT * EXCLUDE (ingested_at, raw_data) FROM raw_games
)
SELECT *, game_id IN (SELECT game_id FROM changed) AS changed
FROM (WITH raw_games AS (FROM loaded) FROM {process_games})
