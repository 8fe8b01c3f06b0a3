WITH incoming AS (
    SELECT * FROM {pair_team_games}
    WHERE home_team_id IN (SELECT team_id FROM teams WHERE is_active)
      AND away_team_id IN (SELECT team_id FROM teams WHERE is_active)
)
SELECT * EXCLUDE (action) FROM {merged_games}
