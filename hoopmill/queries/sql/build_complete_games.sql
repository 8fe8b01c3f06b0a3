WITH loaded AS MATERIALIZED {ingest_games},
logs AS MATERIALIZED {ingest_playoff_games},
finished AS (WITH raw_games AS (FROM loaded) FROM {process_games}),
paired AS (
    SELECT game_id, home.league_id, home.game_date, home.season,
           home.team_id AS home_team_id, away.team_id AS away_team_id,
           home.pts AS home_team_score, away.pts AS away_team_score, 'final' AS game_status
    FROM logs home JOIN logs away USING (game_id)
    WHERE NOT contains(home.matchup, '@') AND contains(away.matchup, '@')
      AND game_id IN (SELECT game_id FROM logs GROUP BY game_id HAVING count(*) = 2)
      AND game_id NOT IN (SELECT game_id FROM finished)
)
SELECT * REPLACE (game_id IN (SELECT game_id FROM logs) AS is_playoff), 'games' AS source
FROM finished
UNION ALL
SELECT * REPLACE (true AS is_playoff), 'playoff_log'
FROM (WITH raw_games AS (FROM paired) FROM {process_games})
