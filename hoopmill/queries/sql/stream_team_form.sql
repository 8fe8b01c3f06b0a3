SELECT * FROM {form_after_each_game}
QUALIFY games_played = max(games_played) OVER (PARTITION BY team_id, season)
