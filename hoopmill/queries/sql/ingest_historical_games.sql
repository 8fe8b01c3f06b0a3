WITH incoming AS (
    SELECT games.* FROM {pair_team_games} games LEFT JOIN season_calendar USING (season)
    WHERE coalesce(end_date, fetched_at::DATE) - game_date BETWEEN 0 AND 30
)
SELECT * EXCLUDE (action) FROM {merged_games}
