WITH meetings AS (
    SELECT *, row_number() OVER (PARTITION BY team_id, opponent_id
                                 ORDER BY game_date DESC, game_id DESC) <= 10 AS recent
    FROM {team_game_rows}
    WHERE team_id < opponent_id
)
SELECT team_id AS team_id_a, opponent_id AS team_id_b, count(*) AS games,
       count(*) FILTER (won) AS wins_a, count(*) FILTER (points < opp_points) AS wins_b,
       count(*) FILTER (points = opp_points) AS ties,
       min(game_date) AS first_game, max(game_date) AS last_game,
       count(*) FILTER (recent) AS recent_games, count(*) FILTER (recent AND won) AS recent_wins_a,
       count(*) FILTER (recent AND points < opp_points) AS recent_wins_b,
       count(*) FILTER (recent AND points = opp_points) AS recent_ties
FROM meetings
GROUP BY team_id, opponent_id
