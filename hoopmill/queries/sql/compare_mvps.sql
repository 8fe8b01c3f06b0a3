WITH measures AS (
    SELECT league_id, season,
           unnest(['pts', 'reb', 'ast', 'ts_pct', 'win_pct']) AS metric,
           unnest([15, 3, 3, 50, 40]) AS lo,
           unnest([35, 15, 12, 70, 90]) AS hi,
           unnest([pts, reb, ast, ts_pct, win_pct]) AS mvp_value,
           unnest([league_avg_pts, league_avg_reb, league_avg_ast, league_avg_ts_pct, 50]) AS usual
    FROM {mvp_board}
), pairs AS (
    SELECT a.*, b.season AS compared_to, b.mvp_value AS other_value
    FROM measures a JOIN measures b USING (league_id, metric)
    WHERE a.season <> b.season
    UNION ALL
    SELECT *, 'League average', usual FROM measures
)
SELECT league_id, season, compared_to, metric, mvp_value, other_value,
       round_even((mvp_value - lo) / (hi - lo) * 100, 0)::BIGINT AS mvp_score,
       round_even((other_value - lo) / (hi - lo) * 100, 0)::BIGINT AS other_score
FROM pairs
