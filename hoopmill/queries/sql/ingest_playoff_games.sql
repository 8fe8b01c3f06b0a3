WITH versions AS (
    SELECT * RENAME (fetched_at AS ingested_at) FROM {project_playoff_games}
    UNION ALL BY NAME
    SELECT * EXCLUDE (raw_data) FROM raw_playoff_games
)
SELECT game_id, team_id,
       first_value(league_id) OVER applied AS league_id,
       first_value(season) OVER applied AS season,
       first_value(game_date) OVER applied AS game_date,
       opponent_team_id, matchup, win_loss, pts, ingested_at
FROM versions
WINDOW applied AS (PARTITION BY game_id, team_id
                   ORDER BY payload_id IS NOT NULL, ingested_at, payload_id, row_position)
QUALIFY row_number() OVER (
    PARTITION BY game_id, team_id
    ORDER BY ingested_at DESC, payload_id DESC NULLS LAST, row_position DESC) = 1
