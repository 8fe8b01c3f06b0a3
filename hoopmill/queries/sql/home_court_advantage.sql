SELECT league_id, season, count(*) AS games, count(*) FILTER (won) AS home_wins,
       avg(won::INT) AS home_win_rate,
       sum(points)::BIGINT AS home_points, sum(opp_points)::BIGINT AS away_points,
       home_points / nullif(away_points, 0) AS points_ratio, points_ratio / 1.05 AS vs_typical
FROM {team_game_rows}
WHERE NOT is_away
GROUP BY league_id, season
