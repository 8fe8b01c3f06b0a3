WITH paired AS {pair_team_games},
incoming AS (
    SELECT paired.* FROM paired LEFT JOIN season_calendar USING (season)
    WHERE game_date BETWEEN coalesce(start_date, fetched_at::DATE - 30)
                        AND coalesce(end_date, fetched_at::DATE)
), merged AS {merged_games}
SELECT league_id, season,
       (SELECT count(DISTINCT game_id) FROM paired g
        WHERE g.league_id = r.league_id AND g.season = r.season) AS games_fetched,
       (SELECT count(DISTINCT game_id) FROM incoming g
        WHERE g.league_id = r.league_id AND g.season = r.season) AS games_loaded,
       (SELECT count(DISTINCT game_id) FROM incoming g ANTI JOIN raw_games USING (game_id)
        WHERE g.league_id = r.league_id AND g.season = r.season) AS games_new,
       (SELECT count(*) FROM merged g
        WHERE g.league_id = r.league_id AND g.season = r.season) AS games_stored
FROM (SELECT DISTINCT league_id, season FROM api_payloads WHERE endpoint = 'leaguegamefinder') r
