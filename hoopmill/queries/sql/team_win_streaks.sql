WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY team_id, season
                              ORDER BY game_date, game_id, is_away) AS nth,
           row_number() OVER (PARTITION BY team_id, season, won
                              ORDER BY game_date, game_id, is_away) AS nth_of_kind
    FROM {team_game_rows}
), streaks AS (
    SELECT team_id, season, won, count(*) AS games, min(game_date) AS began, min(nth) AS place
    FROM numbered
    GROUP BY team_id, season, won, nth - nth_of_kind
)
SELECT team_id, season, sum(games)::BIGINT AS games,
       coalesce(max(games) FILTER (won), 0) AS longest_win_streak,
       coalesce(max(games) FILTER (NOT won), 0) AS longest_loss_streak,
       first(began ORDER BY games DESC, place) FILTER (won) AS win_streak_start,
       first(if(won, games, -games) ORDER BY place DESC) AS current_streak
FROM streaks
GROUP BY team_id, season
