SELECT game_id, league_id, game_date, season, home_team_id, away_team_id,
       home_team_score, away_team_score, game_status,
       strftime(game_date, '%m/%d/%Y') AS date_label
FROM raw_games
WHERE season = '2023-24' AND game_date BETWEEN DATE '2023-12-01' AND DATE '2024-01-31'
