SELECT game_id, league_id, game_date, season, home_team_id, away_team_id,
       home_team_score AS home_score, away_team_score AS away_score,
       CASE sign(home_team_score::BIGINT - away_team_score)
            WHEN 1 THEN home_team_id WHEN -1 THEN away_team_id END AS winner_id,
       abs(home_team_score::BIGINT - away_team_score) AS point_differential,
       home_team_score::BIGINT + away_team_score AS total_score,
       false AS is_playoff, game_status
FROM raw_games
WHERE game_status = 'final' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL
