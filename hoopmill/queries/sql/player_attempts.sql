WITH parsed AS (
    SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data END AS body FROM raw_player_season_stats
)
SELECT *, try_cast(json_extract_string(body, '$.FGA') AS DECIMAL(5, 1)) AS fga,
       try_cast(json_extract_string(body, '$.FTA') AS DECIMAL(5, 1)) AS fta
FROM parsed
