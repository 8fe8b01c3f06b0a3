WITH complete AS MATERIALIZED (
    SELECT *, home_score AS home_team_score, away_score AS away_team_score
    FROM {build_complete_games}
), playoffs AS (
    WITH raw_games AS (FROM complete WHERE is_playoff) FROM {calculate_team_stats}
), regular AS (
    WITH raw_games AS (FROM complete WHERE NOT is_playoff)
    SELECT team_id, season, count(*) AS n, count(*) FILTER (won) AS regular_wins,
           sum(points::BIGINT - opp_points) AS margin
    FROM {team_game_rows}
    GROUP BY ALL
)
SELECT playoffs.*, coalesce(n, 0) AS regular_games,
       ((2000 * regular_wins + n) // (2 * n)) / 1000 AS regular_win_pct,
       sign(margin) * ((20 * abs(margin) + n) // (2 * n)) / 10 AS regular_point_diff
FROM playoffs LEFT JOIN regular USING (team_id, season)
