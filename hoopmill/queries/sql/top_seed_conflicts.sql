SELECT league_id, season, coalesce(conference, '(none)') AS conference, count(*) AS team_count,
       count(*) FILTER (conference_rank = 1) AS top_seeds,
       string_agg(team_id, ',' ORDER BY team_id) FILTER (conference_rank = 1) AS top_seed_ids
FROM raw_season_standings
GROUP BY 1, 2, 3
HAVING top_seeds <> 1
