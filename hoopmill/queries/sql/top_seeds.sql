SELECT team_id, season, league_id, conference, conference_rank, wins, losses, win_pct, games_back
FROM raw_season_standings
WHERE conference_rank = 1
