SELECT league_id, season, count(*) AS games,
       avg(total_score) AS avg_total_score, avg(point_differential) AS avg_margin
FROM {process_games}
GROUP BY league_id, season
