SELECT league_id, count(*) AS value_count,
       quantile_cont((fg_pct * 100)::DOUBLE, 0.05) AS p05,
       quantile_cont((fg_pct * 100)::DOUBLE, 0.95) AS p95
FROM {build_shooting_zones}
WHERE fg_pct IS NOT NULL
GROUP BY league_id
