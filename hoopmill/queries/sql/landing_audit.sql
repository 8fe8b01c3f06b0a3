SELECT payload_id, league_id, endpoint, season, fetched_at, deliveries,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN body IS NULL THEN 'invalid_json'
            WHEN row_set IS NULL THEN 'wrong_shape'
            WHEN len(row_set) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(len(row_set), 0) AS rows_landed
FROM {responses}
