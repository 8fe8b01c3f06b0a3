WITH games AS (
    SELECT *, home_team_score AS home, away_team_score AS away,
           game_status = 'final' AND home IS NOT NULL AND away IS NOT NULL AS finished,
           CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS sides,
           [try_cast(trunc(try_cast(sides ->> ('/team_' || id || '/PTS') AS DECIMAL(38, 12)))
                     AS BIGINT) FOR id IN [home_team_id, away_team_id]] AS source_points
    FROM raw_games
), broken AS (
    SELECT *, 'unknown_status' AS rule FROM games
    WHERE game_status IS NULL OR game_status NOT IN ('final', 'scheduled')
    UNION ALL
    SELECT *, 'final_without_score' FROM games
    WHERE game_status = 'final' AND (home IS NULL OR away IS NULL)
    UNION ALL
    SELECT *, 'tied' FROM games WHERE finished AND home = away
    UNION ALL
    SELECT *, 'score_out_of_range' FROM games
    WHERE finished AND (home NOT BETWEEN 30 AND 200 OR away NOT BETWEEN 30 AND 200)
    UNION ALL
    SELECT *, 'score_differs_from_source' FROM games
    WHERE source_points[1] <> home OR source_points[2] <> away
    UNION ALL
    SELECT *, 'plays_itself' FROM games WHERE home_team_id = away_team_id
    UNION ALL
    SELECT *, 'wrong_season' FROM games
    WHERE NOT starts_with(season, (year(game_date) - (month(game_date) < 8)::INT)::VARCHAR)
)
SELECT game_id, rule, league_id, season, game_date FROM broken
