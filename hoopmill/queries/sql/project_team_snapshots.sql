SELECT payload_id, league_id, season, fetched_at, row_position,
       try_cast(trunc(num['TEAM_ID']) AS BIGINT) AS team_id,
       try_cast(trunc(num['W']) AS INT) AS wins,
       try_cast(trunc(num['L']) AS INT) AS losses,
       try_cast(num['W_PCT'] AS DECIMAL(5, 3)) AS win_pct,
       try_cast(num['PTS'] AS DECIMAL(5, 1)) AS points_per_game,
       try_cast(num['OPP_PTS'] AS DECIMAL(5, 1)) AS opp_points_per_game,
       try_cast(num['FG_PCT'] AS DECIMAL(5, 3)) AS field_goal_pct,
       try_cast(num['FG3_PCT'] AS DECIMAL(5, 3)) AS three_point_pct,
       try_cast(num['FT_PCT'] AS DECIMAL(5, 3)) AS free_throw_pct,
       try_cast(num['REB'] AS DECIMAL(5, 1)) AS rebounds_per_game,
       try_cast(num['AST'] AS DECIMAL(5, 1)) AS assists_per_game
FROM {landed_rows}
WHERE endpoint = 'leaguedashteamstats'
