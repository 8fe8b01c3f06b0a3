SELECT * FROM {landed_team_snapshots}
UNION ALL BY NAME
SELECT * EXCLUDE (game_id, raw_data) FROM raw_team_stats
