WITH rounds AS {playoff_rounds},
deciding AS (
    SELECT seeds.league_id, series.*,
           if(series.round_no = 1, 8, opponents.conference_rank) AS lower_seed_rank
    FROM {top_seeds} seeds
    JOIN rounds opener USING (season, team_id)
    JOIN rounds series USING (season, team_id)
    LEFT JOIN raw_season_standings opponents
           ON opponents.season = series.season AND opponents.team_id = series.opponent_team_id
    WHERE opener.round_no = 1 AND series.round_no = if(opener.won, 2, 1)
)
SELECT season, team_id AS higher_seed_team_id, league_id,
       CASE WHEN round_no = 1 THEN 'Round 1'
            WHEN won THEN 'Conference Finals'
            ELSE 'Round 2' END AS round,
       1 AS higher_seed_rank,
       opponent_team_id AS lower_seed_team_id, lower_seed_rank,
       wins || '-' || losses AS series_result,
       if(won, 0, coalesce(nullif(lower_seed_rank, 0) - 1, 0)) AS upset_margin
FROM deciding
