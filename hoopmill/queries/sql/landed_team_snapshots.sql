-- The rows that a load appends to `raw_team_stats`.
SELECT team_id, league_id, fetched_at::DATE AS stat_date,
       * EXCLUDE (payload_id, league_id, season, fetched_at, row_position, team_id),
       fetched_at AS ingested_at
FROM {project_team_snapshots}
WHERE team_id IN (SELECT team_id FROM teams WHERE is_active)
