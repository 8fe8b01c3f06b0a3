SELECT player_id, season, league_id, points_per_game, fga, fta,
       printf('%.3f', points_per_game::DOUBLE
                      / nullif(2 * (fga::DOUBLE + 0.44::DOUBLE * fta::DOUBLE), 0)
       )::DOUBLE AS ts_pct
FROM {player_attempts}
