WITH finished AS {process_games}, sides AS (
    SELECT league_id, season, unnest([home_team_id, away_team_id]) AS team_id FROM finished
), usable AS (
    SELECT league_id, season, wins::BIGINT + losses AS implied,
           (SELECT count(*) FROM sides
            WHERE (league_id, season, team_id) = (s.league_id, s.season, s.team_id)) AS appearances
    FROM raw_season_standings s
    WHERE wins >= 0 AND losses >= 0
), expected AS (
    SELECT league_id, season, count(*) AS standings, ceil(sum(implied) / 2)::BIGINT AS expected_games,
           ceil(sum(greatest(implied - appearances, 0)) / 2)::BIGINT AS missing_games
    FROM usable
    GROUP BY ALL
), seasons AS (
    SELECT league_id, season FROM raw_games UNION SELECT league_id, season FROM raw_season_standings
)
SELECT league_id, season,
       (SELECT count(*) FROM raw_games g WHERE g.league_id = s.league_id AND g.season = s.season)
           AS stored_games,
       (SELECT count(*) FROM finished g WHERE g.league_id = s.league_id AND g.season = s.season)
           AS finished_games,
       coalesce(standings, 0) AS usable_standings, expected_games, missing_games,
       CASE WHEN standings IS NULL THEN 'no_standings'
            WHEN missing_games > 0 THEN 'needs_backfill'
            ELSE 'complete' END AS status,
       (SELECT count(*) < 1000 FROM finished g
        WHERE g.league_id = s.league_id AND g.season = s.season) AS below_minimum
FROM seasons s LEFT JOIN expected USING (league_id, season)
