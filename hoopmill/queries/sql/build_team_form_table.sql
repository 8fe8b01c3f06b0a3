-- These quotients are either on a tie or much further from one than the twelfth place.
SELECT form.*,
       try_cast(try_cast(COLUMNS('^(fg|three_pt|ft)_pct$') AS DECIMAL(30, 12)) AS DECIMAL(5, 3)),
       try_cast(try_cast(COLUMNS('_per_game$') AS DECIMAL(30, 12)) AS DECIMAL(5, 1))
FROM {calculate_team_stats} form
JOIN {team_rolling_box_stats} box USING (team_id, stat_date)
