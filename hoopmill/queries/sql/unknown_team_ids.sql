SELECT team_id, team_id IN (SELECT team_id FROM teams) AS listed,
       count(DISTINCT game_id) AS games, count(DISTINCT league_id) AS leagues,
       min(game_date) AS first_game, max(game_date) AS last_game
FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM raw_games)
WHERE team_id NOT IN (SELECT team_id FROM teams WHERE is_active)
GROUP BY team_id
