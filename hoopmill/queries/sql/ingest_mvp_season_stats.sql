WITH landed AS {landed_rows},
lines AS (
    SELECT league_id, season, trunc(num['PLAYER_ID']) AS player_id, txt, num,
           nullif(try_cast(trunc(num['TEAM_ID']) AS BIGINT), 0) AS team_id
    FROM landed
    WHERE endpoint = 'leaguedashplayerstats'
    QUALIFY row_number() OVER (PARTITION BY league_id, season, trunc(num['PLAYER_ID'])
                               ORDER BY fetched_at DESC, payload_id DESC, row_position DESC) = 1
), wins AS (
    SELECT league_id, season, trunc(num['TEAM_ID']) AS team_id,
           try_cast(trunc(num['W']) AS INT) AS team_wins
    FROM landed
    WHERE endpoint = 'leaguedashteamstats' AND team_wins IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, season, trunc(num['TEAM_ID'])
                               ORDER BY fetched_at DESC, payload_id DESC, row_position DESC) = 1
)
SELECT w.league_id, w.season, w.player_id,
       CASE WHEN NOT EXISTS (FROM api_payloads p WHERE p.endpoint = 'leaguedashplayerstats'
                             AND p.league_id = w.league_id AND p.season = w.season)
            THEN 'not_requested'
            WHEN NOT EXISTS (FROM lines p WHERE p.league_id = w.league_id AND p.season = w.season)
            THEN 'api_failed'
            WHEN l.player_id IS NULL THEN 'player_not_found'
            ELSE 'ok' END AS status,
       txt['PLAYER_NAME'] AS player_name,
       l.team_id,
       try_cast(trunc(num['GP']) AS INT) AS games_played,
       try_cast(num['PTS'] AS DECIMAL(5, 1)) AS points_per_game,
       try_cast(num['REB'] AS DECIMAL(5, 1)) AS rebounds_per_game,
       try_cast(num['AST'] AS DECIMAL(5, 1)) AS assists_per_game,
       team_wins
FROM mvp_winners w
LEFT JOIN lines l ON l.league_id = w.league_id AND l.season = w.season AND l.player_id = w.player_id
LEFT JOIN wins t ON t.league_id = w.league_id AND t.season = w.season AND t.team_id = l.team_id
