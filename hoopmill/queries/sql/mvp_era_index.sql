WITH board AS {mvp_board},
base AS (FROM board QUALIFY season = min(season) OVER (PARTITION BY league_id))
SELECT league_id, board.season, base.season AS base_season,
       round_even(board.pts / nullif(base.pts, 0) * 100 * 10, 0) / 10 AS pts_idx,
       round_even(board.ts_pct / nullif(base.ts_pct, 0) * 100 * 10, 0) / 10 AS ts_idx
FROM board JOIN base USING (league_id)
