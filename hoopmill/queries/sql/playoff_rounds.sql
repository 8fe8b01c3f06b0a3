WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) AS nth,
           row_number() OVER (PARTITION BY season, team_id, opponent_team_id
                              ORDER BY game_date, game_id) AS nth_meeting
    FROM raw_playoff_games
)
SELECT season, team_id,
       row_number() OVER (PARTITION BY season, team_id ORDER BY min(nth))::INT AS round_no,
       opponent_team_id,
       count(*) FILTER (win_loss = 'W') AS wins,
       count(*) - wins AS losses,
       min(game_date) AS first_game, max(game_date) AS last_game,
       wins > losses AS won
FROM numbered
GROUP BY season, team_id, opponent_team_id, nth - nth_meeting
