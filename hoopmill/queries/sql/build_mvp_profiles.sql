SELECT w.league_id, w.season, w.player_id, w.player_name,
       p.points_per_game, p.rebounds_per_game, p.assists_per_game, p.fg_pct, p.three_pt_pct,
       p.player_efficiency_rating, p.win_shares, shooting.ts_pct,
       s.wins AS team_wins, s.conference_rank AS team_seed, s.win_pct AS team_win_pct,
       avg_pts AS league_avg_pts, avg_reb AS league_avg_reb, avg_ast AS league_avg_ast,
       printf('%.3f', avg_pts / nullif(2 * (avg_fga + 0.44::DOUBLE * avg_fta), 0)
       )::DOUBLE AS league_avg_ts_pct
FROM mvp_winners w
JOIN raw_player_season_stats p USING (player_id, season)
JOIN {player_true_shooting} shooting USING (player_id, season)
LEFT JOIN raw_season_standings s ON s.team_id = w.team_id AND s.season = w.season
LEFT JOIN {league_season_averages} a ON a.league_id = w.league_id AND a.season = w.season
