WITH running AS (
    SELECT team_id, game_date, season, league_id,
           count(*) OVER so_far AS played,
           count(*) FILTER (won) OVER so_far AS wins,
           count(*) FILTER (NOT is_away) OVER so_far AS home_games,
           count(*) FILTER (won AND NOT is_away) OVER so_far AS home_wins,
           count(*) OVER ten AS n,
           sum(points) OVER ten AS scored,
           sum(opp_points) OVER ten AS conceded,
           count(*) FILTER (won) OVER five AS recent_wins,
           count(*) FILTER (NOT won) OVER five AS recent_losses
    FROM {team_game_rows}
    WINDOW so_far AS (PARTITION BY team_id, season ORDER BY game_date, game_id, is_away),
           ten AS (PARTITION BY team_id, season ORDER BY game_date, game_id, is_away
                   ROWS 9 PRECEDING),
           five AS (PARTITION BY team_id, season ORDER BY game_date, game_id, is_away
                    ROWS 4 PRECEDING)
)
SELECT team_id, game_date AS stat_date, season, league_id,
       played AS games_played, wins, played - wins AS losses,
       ((2000 * wins + played) // (2 * played)) / 1000 AS win_pct,
       sign(scored) * ((20 * abs(scored) + n) // (2 * n)) / 10 AS avg_points,
       sign(conceded) * ((20 * abs(conceded) + n) // (2 * n)) / 10 AS avg_opp_points,
       sign(scored - conceded) * ((20 * abs(scored - conceded) + n) // (2 * n)) / 10 AS point_diff,
       home_wins || '-' || (home_games - home_wins) AS home_record,
       (wins - home_wins) || '-' || (played - home_games - wins + home_wins) AS away_record,
       recent_wins || '-' || recent_losses AS last_5_record
FROM running
