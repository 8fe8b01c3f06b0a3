SELECT check_date::DATE AS check_day, table_name, check_name,
       count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks,
       sum(coalesce(records_checked, 0))::BIGINT AS records_checked,
       sum(coalesce(records_failed, 0))::BIGINT AS records_failed,
       max(check_date) FILTER (NOT passed) AS last_failure
FROM data_quality_checks
GROUP BY ALL
