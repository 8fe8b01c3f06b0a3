WITH from_landed AS (
    WITH raw_player_season_stats AS (
        SELECT league_id, season,
               try_cast(num['MIN'] AS DECIMAL(5, 1)) AS minutes_per_game,
               try_cast(num['PTS'] AS DECIMAL(5, 1)) AS points_per_game,
               try_cast(num['REB'] AS DECIMAL(5, 1)) AS rebounds_per_game,
               try_cast(num['AST'] AS DECIMAL(5, 1)) AS assists_per_game,
               try_cast(num['FG_PCT'] AS DECIMAL(5, 3)) AS fg_pct,
               to_json(txt)::VARCHAR AS raw_data
        FROM {landed_rows}
        WHERE endpoint = 'leaguedashplayerstats' AND num['PLAYER_ID'] IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY league_id, season, trunc(num['PLAYER_ID'])
                                   ORDER BY fetched_at DESC, payload_id DESC, row_position DESC) = 1
    )
    SELECT *, 'landed' AS source FROM {league_season_averages}
), either AS (
    SELECT * FROM from_landed
    UNION ALL
    SELECT *, 'stored' FROM {league_season_averages} ANTI JOIN from_landed USING (league_id, season)
)
SELECT * FROM either SEMI JOIN mvp_winners USING (league_id, season)
