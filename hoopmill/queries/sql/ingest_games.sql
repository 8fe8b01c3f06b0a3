WITH incoming AS {pair_team_games}
SELECT * EXCLUDE (action) FROM {merged_games}
