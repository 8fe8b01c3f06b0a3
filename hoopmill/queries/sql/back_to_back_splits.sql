WITH spaced AS (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY team_id, season
                                               ORDER BY game_date, game_id, is_away) AS gap
    FROM {team_game_rows}
), rested AS (
    SELECT league_id, season, avg(points) AS mean FROM spaced WHERE gap > 1 GROUP BY ALL
), splits AS (
    SELECT league_id, season, greatest(gap - 1, 0)::INT AS rest_days, count(*) AS games,
           count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate,
           avg(points) AS avg_points, avg(opp_points) AS avg_opp_points
    FROM spaced
    WHERE gap IS NOT NULL
    GROUP BY ALL
)
SELECT splits.*, avg_points / nullif(mean, 0) AS points_ratio,
       CASE WHEN rest_days = 0 THEN points_ratio / 0.95 END AS vs_typical
FROM splits LEFT JOIN rested USING (league_id, season)
