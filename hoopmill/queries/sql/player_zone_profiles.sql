SELECT player_id, season, zone, league_id, fga, fgm,
       round(z.zone_frequency * 100, 1) AS attempt_pct,
       (z.fg_pct * 100)::DOUBLE AS fg_pct,
       round(z.league_fg_pct * 100, 1) AS league_fg_pct,
       round(z.league_attempt_share * 100, 1) AS league_attempt_pct,
       round((z.fg_pct - z.league_fg_pct) * 100, 1) AS fg_pct_delta,
       CASE WHEN z.fg_pct IS NOT NULL THEN round_even(100 * percent_rank() OVER (
           PARTITION BY league_id, season, zone, z.fg_pct IS NULL ORDER BY z.fg_pct), 0)::INT
       END AS percentile
FROM {build_shooting_zones} z
