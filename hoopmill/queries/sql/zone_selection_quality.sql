SELECT player_id, season, zone, attempt_pct, fg_pct_delta, fg_pct_delta >= 0 AS above_avg,
       CASE WHEN attempt_pct IS NOT NULL AND fg_pct_delta IS NOT NULL
            THEN if(attempt_pct >= 100 / 6, 'high', 'low') || '_volume_'
                 || if(fg_pct_delta >= 0, 'above', 'below') END AS quadrant
FROM {player_zone_profiles}
