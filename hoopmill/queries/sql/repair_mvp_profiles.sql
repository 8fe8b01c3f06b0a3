WITH typed_profiles AS {build_mvp_profiles}, loaded AS {merged_player_seasons}, corrected AS (
    WITH raw_player_season_stats AS (FROM loaded) FROM {reseed_mvp_winners}
), repaired_profiles AS (
    WITH raw_player_season_stats AS (FROM loaded), mvp_winners AS (FROM corrected)
    FROM {build_mvp_profiles}
)
SELECT league_id, season, corrected.player_id, typed_player_id, status,
       CASE WHEN n.player_id IS NULL THEN 'missing'
            WHEN o.player_id IS NULL THEN 'added'
            WHEN o.player_id <> n.player_id THEN 'replaced'
            WHEN o IS DISTINCT FROM n THEN 'updated'
            ELSE 'unchanged' END AS action,
       o.points_per_game AS old_points_per_game, n.points_per_game AS new_points_per_game,
       o.ts_pct AS old_ts_pct, n.ts_pct AS new_ts_pct,
       o.team_wins AS old_team_wins, n.team_wins AS new_team_wins
FROM corrected
LEFT JOIN typed_profiles o USING (league_id, season)
LEFT JOIN repaired_profiles n USING (league_id, season)
