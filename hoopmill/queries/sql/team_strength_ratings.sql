WITH RECURSIVE sides AS (SELECT * FROM {team_game_rows}),
passes AS (
    SELECT 0 AS pass, league_id, season, team_id, count(*) AS games,
           avg(points::BIGINT - opp_points) AS avg_margin, 0::DOUBLE AS rating
    FROM sides
    GROUP BY league_id, season, team_id
    UNION ALL
    SELECT own.pass + 1, own.league_id, own.season, own.team_id, own.games, own.avg_margin,
           (own.rating + own.avg_margin + avg(other.rating)) / 2
    FROM passes own
    JOIN sides USING (league_id, season, team_id)
    JOIN passes other ON other.league_id = own.league_id AND other.season = own.season
                     AND other.team_id = sides.opponent_id
    WHERE own.pass < 20
    GROUP BY own.pass, own.league_id, own.season, own.team_id, own.games, own.avg_margin, own.rating
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 20
