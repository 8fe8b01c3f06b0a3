WITH seeds AS (
    SELECT season, team_id, league_id, conference,
           (SELECT count(*) FROM raw_playoff_games g
            WHERE g.season = s.season AND g.team_id = s.team_id) AS games_logged
    FROM {top_seeds} s
)
SELECT season, team_id, league_id, conference,
       if(games_logged = 0, 'no_games', 'no_round_2') AS reason, games_logged
FROM seeds
WHERE NOT EXISTS (FROM {build_playoff_upsets} o
                  WHERE o.season = seeds.season AND o.higher_seed_team_id = seeds.team_id)
