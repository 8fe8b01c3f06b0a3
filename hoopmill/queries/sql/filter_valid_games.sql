WITH judged AS (
    SELECT *, home_team_id IN (SELECT team_id FROM teams WHERE is_active) AS home_ok,
           away_team_id IN (SELECT team_id FROM teams WHERE is_active) AS away_ok
    FROM {pair_team_games}
)
SELECT payload_id, game_id, league_id, home_team_id, away_team_id, home_ok AND away_ok AS admitted,
       CASE WHEN NOT home_ok AND NOT away_ok THEN 'both'
            WHEN NOT home_ok THEN 'home'
            WHEN NOT away_ok THEN 'away' END AS reason
FROM judged
