WITH incoming AS (
    SELECT * FROM {pair_team_games}
    WHERE game_date BETWEEN fetched_at::DATE - 7 AND fetched_at::DATE
)
SELECT * FROM {merged_games} WHERE action IS NOT NULL
