SELECT league_id, season, count(DISTINCT team_id) AS teams, count(*) AS total_records,
       avg(games_played) AS avg_games_per_team, avg(avg_points) AS league_avg_points
FROM {calculate_team_stats}
GROUP BY league_id, season
