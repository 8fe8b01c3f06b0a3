WITH fixtures AS (
    SELECT game_id, is_away, league_id, if(is_away, away_team_id, home_team_id) AS team_id,
           season, game_date, if(is_away, home_team_id, away_team_id) AS opponent_id
    FROM raw_games, (VALUES (false), (true)) sides(is_away)
)
SELECT f.*, count(past.game_id) AS games_played, count(*) FILTER (won) AS wins,
       (f.game_date - max(past.game_date) - 1)::INT AS rest_days,
       CASE WHEN games_played >= 5 THEN avg(won::INT) END AS win_rate,
       CASE WHEN games_played >= 5 THEN avg(points) END AS avg_points,
       CASE WHEN games_played >= 5 THEN avg(opp_points) END AS avg_opp_points
FROM fixtures f
LEFT JOIN {team_game_rows} past
       ON past.team_id = f.team_id AND past.season = f.season AND past.game_date < f.game_date
GROUP BY f.game_id, f.is_away, f.league_id, f.team_id, f.season, f.game_date, f.opponent_id
