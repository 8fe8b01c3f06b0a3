SELECT team_id, game_date, count(DISTINCT game_id) AS games, count(DISTINCT season) AS seasons,
       min(game_id) AS first_game_id, max(game_id) AS last_game_id,
       team_id IN (SELECT team_id FROM teams WHERE is_active) AS is_valid_team
FROM {team_game_rows}
GROUP BY team_id, game_date
HAVING games > 1
