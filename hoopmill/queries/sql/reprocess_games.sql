WITH earlier AS {process_games},
loaded AS {ingest_games},
later AS (WITH raw_games AS (FROM loaded) FROM {process_games})
SELECT later.*,
       CASE WHEN earlier.game_id IS NULL THEN 'inserted'
            WHEN later.home_score = earlier.home_score AND later.away_score = earlier.away_score
            THEN 'unchanged'
            ELSE 'updated' END AS action
FROM later LEFT JOIN earlier ON later.game_id = earlier.game_id
UNION ALL
SELECT *, 'retained' FROM earlier ANTI JOIN later USING (game_id)
