SELECT player_id, season, zone, league_id, player_name, team_id, fga, fgm, fg_pct,
       printf('%.3f', fga / season_attempts)::DOUBLE AS zone_frequency,
       league_fg_pct, league_attempt_share
FROM {splits_with_team} JOIN {league_zone_baseline} USING (league_id, season, zone)
WHERE season_attempts >= 200
