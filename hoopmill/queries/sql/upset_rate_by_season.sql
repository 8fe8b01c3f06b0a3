SELECT league_id, season, count(*) AS seeds, count(*) FILTER (upset) AS upsets,
       round_even(upsets / seeds * 100 * 10, 0) / 10 AS upset_rate
FROM {upset_board}
GROUP BY league_id, season
