SELECT * FROM teams WHERE is_active ORDER BY team_id
