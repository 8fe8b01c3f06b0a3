WITH games AS {process_games}
SELECT game_id, league_id, season, game_date, home_team_id AS team_id, away_team_id AS opponent_id,
       false AS is_away, home_score AS points, away_score AS opp_points,
       home_score > away_score AS won
FROM games
UNION ALL
SELECT game_id, league_id, season, game_date, away_team_id, home_team_id,
       true, away_score, home_score, away_score > home_score
FROM games
