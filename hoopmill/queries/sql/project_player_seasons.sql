SELECT payload_id, league_id, season, fetched_at, row_position,
       try_cast(trunc(num['PLAYER_ID']) AS BIGINT) AS player_id,
       txt['PLAYER_NAME'] AS player_name,
       nullif(try_cast(trunc(num['TEAM_ID']) AS BIGINT), 0) AS team_id,
       try_cast(trunc(num['GP']) AS INT) AS games_played,
       try_cast(num['MIN'] AS DECIMAL(5, 1)) AS minutes_per_game,
       try_cast(num['PTS'] AS DECIMAL(5, 1)) AS points_per_game,
       try_cast(num['REB'] AS DECIMAL(5, 1)) AS rebounds_per_game,
       try_cast(num['AST'] AS DECIMAL(5, 1)) AS assists_per_game,
       try_cast(num['STL'] AS DECIMAL(4, 2)) AS steals_per_game,
       try_cast(num['BLK'] AS DECIMAL(4, 2)) AS blocks_per_game,
       try_cast(num['FGA'] AS DECIMAL(5, 1)) AS fga,
       try_cast(num['FTA'] AS DECIMAL(5, 1)) AS fta,
       try_cast(num['FG_PCT'] AS DECIMAL(5, 3)) AS fg_pct,
       try_cast(num['FG3_PCT'] AS DECIMAL(5, 3)) AS three_pt_pct,
       try_cast(num['FT_PCT'] AS DECIMAL(5, 3)) AS ft_pct,
       NULL::DECIMAL(5, 2) AS player_efficiency_rating,
       NULL::DECIMAL(6, 2) AS win_shares
FROM {landed_rows}
WHERE endpoint = 'leaguedashplayerstats' AND player_id IS NOT NULL
