WITH versions AS (
    SELECT * RENAME (fetched_at AS ingested_at) FROM {project_standings}
    UNION ALL BY NAME
    SELECT * FROM raw_season_standings
)
SELECT team_id, season, league_id, conference, conference_rank, wins, losses, win_pct, games_back,
       ingested_at
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY team_id, season
    ORDER BY ingested_at DESC, payload_id DESC NULLS LAST, row_position DESC) = 1
