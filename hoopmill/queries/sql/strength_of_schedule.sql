WITH sides AS (FROM {team_game_rows} WHERE team_id <> opponent_id), rated AS (
    SELECT *, (SELECT avg(other.won::INT) FROM sides other
               WHERE other.team_id = own.opponent_id AND other.season = own.season
                 AND other.opponent_id <> own.team_id) AS rate
    FROM sides own
)
SELECT team_id, season, count(*) AS games, count(DISTINCT opponent_id) AS opponents,
       count(rate) AS rated_games, avg(rate) AS opponents_win_rate
FROM rated
GROUP BY team_id, season
