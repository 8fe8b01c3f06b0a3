"""Grouping and join keys shared by the operators. Team and player ids are globally unique."""

LEAGUE_SEASON = ["league_id", "season"]
LEAGUE_ZONE = ["league_id", "season", "zone"]
PLAYER_SEASON = ["player_id", "season"]
TEAM_SEASON = ["team_id", "season"]
