SELECT * FROM {form_after_each_game}
QUALIFY row_number() OVER (PARTITION BY team_id, stat_date
                           ORDER BY games_played DESC, season DESC) = 1
