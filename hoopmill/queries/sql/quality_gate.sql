WITH entries AS (
    SELECT league_id,
           CASE WHEN NOT passed AND check_date >= TIMESTAMP '2025-01-06 00:00:00'
                THEN printf('%s.%s: %s failed of %s', table_name, check_name,
                            coalesce(records_failed::VARCHAR, 'None'),
                            coalesce(records_checked::VARCHAR, 'None')) END AS entry
    FROM data_quality_checks
)
SELECT league_id, count(entry) AS failures, count(entry) = 0 AS gate_passed,
       'Data quality checks failed: ' || string_agg(entry, '; ' ORDER BY entry) AS message
FROM entries
GROUP BY league_id
