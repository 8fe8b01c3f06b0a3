WITH versions AS (
    SELECT game_id, home_team_score, away_team_score, game_status, false AS landed FROM raw_games
    UNION ALL BY NAME
    SELECT paired.*, true AS landed
    FROM {pair_team_games} paired LEFT JOIN raw_games USING (game_id)
    WHERE ingested_at IS NULL OR fetched_at >= ingested_at
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY game_id ORDER BY landed, fetched_at, payload_id) AS nth
    FROM versions
)
SELECT b.game_id, b.payload_id, b.league_id, b.fetched_at,
       a.home_team_score AS old_home_score, a.away_team_score AS old_away_score,
       a.game_status AS old_status,
       b.home_team_score AS new_home_score, b.away_team_score AS new_away_score,
       b.game_status AS new_status,
       coalesce(a.game_status = 'final', false) AND a.home_team_score IS NOT NULL
           AND a.away_team_score IS NOT NULL AS was_finished
FROM ordered a JOIN ordered b ON b.game_id = a.game_id AND b.nth = a.nth + 1
WHERE a.home_team_score IS DISTINCT FROM b.home_team_score
   OR a.away_team_score IS DISTINCT FROM b.away_team_score
   OR a.game_status IS DISTINCT FROM b.game_status
