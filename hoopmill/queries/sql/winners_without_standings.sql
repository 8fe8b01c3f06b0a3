SELECT * FROM mvp_winners w
WHERE NOT EXISTS (FROM raw_season_standings s WHERE s.team_id = w.team_id AND s.season = w.season)
