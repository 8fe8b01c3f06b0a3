-- `raw_games` after applying the paired games that the including statement calls `incoming`.
WITH versions AS (
    SELECT * EXCLUDE (raw_data), false AS landed FROM raw_games
    UNION ALL BY NAME
    SELECT incoming.* EXCLUDE (fetched_at), fetched_at AS ingested_at, true AS landed
    FROM incoming LEFT JOIN raw_games USING (game_id)
    WHERE raw_games.ingested_at IS NULL OR raw_games.ingested_at <= fetched_at
), ordered AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS total,
           row_number() OVER (PARTITION BY game_id ORDER BY landed, ingested_at, payload_id) AS nth
    FROM versions
)
SELECT game_id, oldest.league_id, oldest.game_date, oldest.season,
       oldest.home_team_id, oldest.away_team_id,
       newest.home_team_score, newest.away_team_score, newest.game_status, newest.ingested_at,
       CASE WHEN oldest.landed THEN 'inserted' WHEN newest.landed THEN 'updated' END AS action
FROM ordered oldest JOIN ordered newest USING (game_id)
WHERE oldest.nth = 1 AND newest.nth = newest.total
