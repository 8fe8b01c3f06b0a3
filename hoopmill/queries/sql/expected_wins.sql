WITH totals AS (
    SELECT team_id, season, count(*) AS games, count(*) FILTER (won) AS wins,
           sum(points)::BIGINT AS points, sum(opp_points)::BIGINT AS opp_points,
           count(*) FILTER (abs(points::BIGINT - opp_points) <= 5) AS close_games,
           count(*) FILTER (points::BIGINT - opp_points BETWEEN 1 AND 5) AS close_wins
    FROM {team_game_rows}
    GROUP BY team_id, season
)
SELECT *,
       CASE WHEN points > 0 AND opp_points >= 0
            THEN games * pow(points, 13.91) / (pow(points, 13.91) + pow(opp_points, 13.91))
       END AS expected_wins,
       wins - expected_wins AS luck
FROM totals
