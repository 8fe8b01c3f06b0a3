SELECT *,
       try_cast(trunc(try_cast(json_extract_string(
           CASE WHEN json_valid(raw_data) THEN raw_data END, '$.row[2]'
       ) AS DECIMAL(38, 12))) AS BIGINT) AS team_id,
       sum(coalesce(fga, 0)) OVER (PARTITION BY player_id, season) AS season_attempts
FROM raw_shot_zone_splits
