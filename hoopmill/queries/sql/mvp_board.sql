WITH board AS (
    SELECT p.league_id, p.season,
           row_number() OVER (PARTITION BY p.league_id ORDER BY p.season DESC)::INT
               AS list_position,
           p.player_id, p.player_name, t.team_id, t.team_abbr AS team,
           points_per_game::DOUBLE AS pts, rebounds_per_game::DOUBLE AS reb,
           assists_per_game::DOUBLE AS ast,
           round(p.ts_pct * 100, 1) AS ts_pct, (team_win_pct * 100)::DOUBLE AS win_pct,
           league_avg_pts, league_avg_reb, league_avg_ast,
           round(p.league_avg_ts_pct * 100, 1) AS league_avg_ts_pct
    FROM {build_mvp_profiles} p
    JOIN mvp_winners w USING (league_id, season)
    JOIN teams t ON t.team_id = w.team_id
), ranked AS (
    SELECT league_id, season, metric, amount,
           row_number() OVER (PARTITION BY league_id, metric ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY league_id, metric) AS n
    FROM board UNPIVOT (amount FOR metric IN (pts, reb, ast, ts_pct, win_pct))
), tied AS (
    SELECT league_id, season, metric,
           round_even(avg(place) OVER (PARTITION BY league_id, metric, amount) / n * 100, 0)::INT
               AS percentile
    FROM ranked
)
SELECT board.*,
       max(percentile) FILTER (metric = 'pts') AS pts_percentile,
       max(percentile) FILTER (metric = 'reb') AS reb_percentile,
       max(percentile) FILTER (metric = 'ast') AS ast_percentile,
       max(percentile) FILTER (metric = 'ts_pct') AS ts_pct_percentile,
       max(percentile) FILTER (metric = 'win_pct') AS win_pct_percentile
FROM board LEFT JOIN tied USING (league_id, season)
GROUP BY ALL
