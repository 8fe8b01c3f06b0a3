WITH openers AS (
    FROM raw_playoff_games
    QUALIFY row_number() OVER (PARTITION BY season, team_id ORDER BY game_date, game_id) = 1
)
SELECT o.season, o.team_id, o.league_id, o.opponent_team_id,
       own.conference_rank AS team_rank, other.conference_rank AS opponent_rank,
       9 - own.conference_rank AS expected_opponent_rank
FROM openers o
JOIN raw_season_standings own ON own.season = o.season AND own.team_id = o.team_id
JOIN raw_season_standings other ON other.season = o.season AND other.team_id = o.opponent_team_id
WHERE own.conference_rank + other.conference_rank <> 9
