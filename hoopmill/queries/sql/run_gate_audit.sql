SELECT run_id, r.league_id, status,
       count(check_id) AS checks,
       count(*) FILTER (NOT passed) AS failed_checks,
       min(check_date) FILTER (NOT passed) AS first_failure,
       coalesce(status = 'success', false) AND failed_checks > 0 AS gate_missed
FROM dag_runs r
LEFT JOIN data_quality_checks c
       ON c.league_id = r.league_id AND check_date BETWEEN start_time AND end_time
GROUP BY run_id, r.league_id, status
