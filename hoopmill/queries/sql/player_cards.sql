WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY player_id, season
                              ORDER BY attempt_pct DESC NULLS LAST, zone) AS by_volume,
           row_number() OVER (PARTITION BY player_id, season
                              ORDER BY fg_pct DESC NULLS LAST, zone) AS by_accuracy
    FROM {player_zone_profiles}
)
SELECT player_id, season, most.zone AS primary_zone, most.attempt_pct AS primary_attempt_pct,
       best.zone AS best_zone, best.fg_pct AS best_fg_pct,
       best.league_fg_pct AS best_league_fg_pct, best.percentile AS best_percentile
FROM ranked most JOIN ranked best USING (player_id, season)
WHERE most.by_volume = 1 AND best.by_accuracy = 1
