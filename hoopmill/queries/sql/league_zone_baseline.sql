-- printf rounds a double by its exact binary value.
WITH totals AS (
    SELECT league_id, season, zone, count(*) AS players,
           sum(coalesce(fga, 0))::BIGINT AS attempts, sum(coalesce(fgm, 0))::BIGINT AS made
    FROM raw_shot_zone_splits
    GROUP BY league_id, season, zone
)
SELECT *,
       printf('%.3f', made / nullif(attempts, 0))::DOUBLE AS league_fg_pct,
       printf('%.3f', attempts / nullif(sum(attempts) OVER (PARTITION BY league_id, season), 0)
       )::DOUBLE AS league_attempt_share
FROM totals
