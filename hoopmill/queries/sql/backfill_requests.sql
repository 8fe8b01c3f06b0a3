WITH overdue AS (
    SELECT league_id, season, game_date FROM raw_games
    WHERE game_date < DATE '2025-01-27' AND game_id NOT IN (SELECT game_id FROM {process_games})
), short AS (
    SELECT league_id, season, missing_games, min(game_date) AS first_day, max(game_date) AS last_day
    FROM {season_coverage} LEFT JOIN overdue USING (league_id, season)
    GROUP BY league_id, season, missing_games
    HAVING missing_games > count(game_date)
), openers AS (
    SELECT DISTINCT league_id, season, game_date AS start_date FROM overdue o
    WHERE NOT EXISTS (FROM overdue e WHERE e.league_id = o.league_id AND e.season = o.season
                                       AND o.game_date - e.game_date BETWEEN 1 AND 7)
)
SELECT league_id, season,
       if(c.start_date IS NULL, NULL, least(c.start_date, first_day)) AS start_date,
       if(c.end_date IS NULL, NULL, greatest(c.end_date, last_day)) AS end_date,
       'missing_games' AS reason, missing_games AS games
FROM short LEFT JOIN season_calendar c USING (season)
UNION ALL
SELECT o.league_id, o.season, start_date, max(game_date), 'overdue_results', count(*)
FROM (FROM overdue ANTI JOIN short USING (league_id, season)) o
ASOF JOIN openers s ON o.league_id = s.league_id AND o.season = s.season AND game_date >= start_date
GROUP BY o.league_id, o.season, start_date
