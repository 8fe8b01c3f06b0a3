SELECT league_id, opponent_team_id, opponent, count(*) AS upsets,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY count(*) DESC, opponent, opponent_team_id) AS list_position
FROM {upset_board}
WHERE upset
GROUP BY league_id, opponent_team_id, opponent
