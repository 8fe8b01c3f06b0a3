SELECT game_id, raw_games.league_id, game_date,
       home.team_name AS home_team, away.team_name AS away_team,
       home_team_score, away_team_score, game_status,
       (game_date - DATE '2025-01-27')::INT AS days_from_as_of,
       game_date <= DATE '2025-01-27' AS is_recent,
       game_date >= DATE '2025-01-27' AS is_upcoming
FROM raw_games
LEFT JOIN teams home ON home.team_id = home_team_id
LEFT JOIN teams away ON away.team_id = away_team_id
WHERE game_date BETWEEN DATE '2025-01-20' AND DATE '2025-02-26'
