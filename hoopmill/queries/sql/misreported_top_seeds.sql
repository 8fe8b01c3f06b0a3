SELECT o.season, o.higher_seed_team_id AS seed_team_id, o.league_id, o.round,
       o.lower_seed_team_id AS opponent_team_id, o.lower_seed_rank AS opponent_rank,
       o.series_result, board.result AS shown_result,
       CASE WHEN o.higher_seed_team_id NOT IN (SELECT team_id FROM teams) THEN 'seed_unlisted'
            WHEN o.lower_seed_team_id IS NULL
              OR o.lower_seed_team_id NOT IN (SELECT team_id FROM teams) THEN 'opponent_unknown'
            WHEN o.lower_seed_rank IS NULL OR o.lower_seed_rank = 0 THEN 'opponent_unranked'
            ELSE 'opponent_not_lower' END AS reason
FROM {build_playoff_upsets} o
LEFT JOIN {upset_board} board
       ON board.season = o.season AND board.seed_team_id = o.higher_seed_team_id
WHERE o.round IN ('Round 1', 'Round 2') AND board.upset IS NOT TRUE
