SELECT league_id, conference, count(*) AS seeds, count(*) FILTER (upset) AS upsets,
       round_even(upsets / seeds * 100 * 10, 0) / 10 AS upset_rate
FROM {upset_board}
WHERE conference IS NOT NULL
GROUP BY league_id, conference
