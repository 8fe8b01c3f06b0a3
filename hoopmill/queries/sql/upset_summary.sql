SELECT league_id, count(upset) AS seeds, count(*) FILTER (upset) AS upsets,
       coalesce(printf('%.1f', upsets / nullif(seeds, 0) * 100)::DOUBLE, 0) AS upset_rate
FROM (SELECT DISTINCT league_id FROM teams) LEFT JOIN {upset_board} USING (league_id)
GROUP BY league_id
