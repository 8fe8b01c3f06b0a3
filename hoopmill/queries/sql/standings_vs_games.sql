WITH counted AS (
    SELECT team_id, season, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
    FROM {team_game_rows}
    GROUP BY team_id, season
)
SELECT team_id, season, s.wins AS official_wins, s.losses AS official_losses,
       coalesce(c.wins, 0) AS counted_wins, coalesce(c.losses, 0) AS counted_losses,
       CASE WHEN s.league_id IS NULL THEN 'no_standing'
            WHEN c.wins IS NULL THEN 'no_games'
            WHEN s.wins = c.wins AND s.losses = c.losses THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM raw_season_standings s FULL JOIN counted c USING (team_id, season)
