-- `raw_shot_zone_splits` after the load, with the part of `raw_data` that later steps read.
WITH source_rows AS (
    SELECT payload_id, row_position, json_object('row', cells[:3])::VARCHAR AS raw_data
    FROM {landed_rows}
), versions AS (
    SELECT * RENAME (fetched_at AS ingested_at)
    FROM {unpivot_shot_zones} JOIN source_rows USING (payload_id, row_position)
    UNION ALL BY NAME
    SELECT * FROM raw_shot_zone_splits
)
SELECT player_id, season, zone, league_id, player_name, fga, fgm, fg_pct, raw_data, ingested_at
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY player_id, season, zone
    ORDER BY ingested_at DESC, payload_id DESC NULLS LAST, row_position DESC) = 1
