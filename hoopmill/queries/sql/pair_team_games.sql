WITH sides AS (
    SELECT payload_id, league_id, season, fetched_at, row_position, game_date,
           txt['GAME_ID'] AS game_id,
           try_cast(trunc(num['TEAM_ID']) AS BIGINT) AS team_id,
           try_cast(trunc(num['PTS']) AS INT) AS pts,
           contains(txt['MATCHUP'], '@') AS is_away
    FROM {landed_rows}
    WHERE endpoint = 'leaguegamefinder'
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY payload_id, game_id ORDER BY row_position) AS nth,
           row_number() OVER (PARTITION BY payload_id, game_id, is_away
                              ORDER BY row_position DESC) AS nth_last
    FROM sides
    WHERE game_id IS NOT NULL AND game_date IS NOT NULL AND team_id IS NOT NULL
      AND is_away IS NOT NULL
)
SELECT payload_id, game_id, opener.league_id, opener.game_date, opener.season,
       home.team_id AS home_team_id, away.team_id AS away_team_id,
       home.pts AS home_team_score, away.pts AS away_team_score,
       CASE WHEN opener.pts <> 0 THEN 'final' ELSE 'scheduled' END AS game_status,
       opener.fetched_at
FROM ranked opener
JOIN ranked home USING (payload_id, game_id)
JOIN ranked away USING (payload_id, game_id)
WHERE opener.nth = 1
  AND home.nth_last = 1 AND NOT home.is_away
  AND away.nth_last = 1 AND away.is_away
