SELECT league_id, season, count(*) AS qualified_players,
       round_even(avg((points_per_game * 10)::BIGINT), 0) / 10 AS avg_pts,
       round_even(avg((rebounds_per_game * 10)::BIGINT), 0) / 10 AS avg_reb,
       round_even(avg((assists_per_game * 10)::BIGINT), 0) / 10 AS avg_ast,
       round_even(avg((fga * 10)::BIGINT), 0) / 10 AS avg_fga,
       round_even(avg((fta * 10)::BIGINT), 0) / 10 AS avg_fta,
       round_even(avg((fg_pct * 1000)::BIGINT), 0) / 1000 AS avg_fg_pct
FROM {player_attempts}
WHERE minutes_per_game >= 20
GROUP BY league_id, season
