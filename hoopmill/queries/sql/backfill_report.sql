SELECT league_id, season, endpoint,
       count(*) AS payloads,
       count(*) FILTER (row_set IS NULL) AS failed_payloads,
       coalesce(sum(len(row_set)), 0)::BIGINT AS rows_landed,
       max(fetched_at) FILTER (len(row_set) > 0) AS last_success,
       CASE WHEN sum(len(row_set)) > 0 THEN 'loaded' ELSE 'skipped' END AS status
FROM {responses}
GROUP BY league_id, season, endpoint
