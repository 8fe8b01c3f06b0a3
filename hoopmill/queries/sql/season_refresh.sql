WITH requested AS MATERIALIZED (FROM api_payloads WHERE season = '2024-25')
SELECT * FROM (WITH api_payloads AS (FROM requested) FROM {weekly_refresh})
