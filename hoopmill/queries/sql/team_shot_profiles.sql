WITH totals AS (
    SELECT league_id, season, team_id, zone,
           sum(coalesce(fga, 0))::BIGINT AS attempts, sum(coalesce(fgm, 0))::BIGINT AS made
    FROM {splits_with_team}
    WHERE team_id IN (SELECT team_id FROM teams)
    GROUP BY ALL
), shares AS (
    SELECT *, made / nullif(attempts, 0) AS fg_pct,
           attempts / nullif(sum(attempts) OVER (PARTITION BY league_id, season, team_id), 0)
               AS attempt_share
    FROM totals
)
SELECT shares.*, league_fg_pct, league_attempt_share, win_pct AS team_win_pct
FROM shares
JOIN {league_zone_baseline} USING (league_id, season, zone)
LEFT JOIN raw_season_standings USING (team_id, season)
