WITH nothing_stored AS (FROM raw_shot_zone_splits WHERE false),
survivors AS (WITH raw_shot_zone_splits AS (FROM nothing_stored) FROM {merged_shot_zones})
SELECT * FROM (WITH raw_shot_zone_splits AS (FROM survivors) FROM {league_zone_baseline})
