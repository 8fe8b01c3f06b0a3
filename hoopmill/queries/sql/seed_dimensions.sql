SELECT * REPLACE (coalesce(is_active, true) AS is_active),
       (SELECT count(*) FROM mvp_winners w WHERE w.team_id = teams.team_id) AS mvp_seasons
FROM teams
