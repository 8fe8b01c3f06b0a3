SELECT count(*) AS total_games,
       count(DISTINCT league_id) AS leagues, count(DISTINCT season) AS seasons,
       min(game_date) AS first_game, max(game_date) AS last_game,
       coalesce(avg(total_score), 0) AS avg_total_score,
       coalesce(avg(point_differential), 0) AS avg_margin
FROM {process_games}
