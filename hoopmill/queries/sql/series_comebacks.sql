WITH marked AS (
    SELECT *, row_number() OVER log = 1
              OR opponent_team_id IS DISTINCT FROM lag(opponent_team_id) OVER log AS opens
    FROM raw_playoff_games
    WINDOW log AS (PARTITION BY season, team_id ORDER BY game_date, game_id)
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY season, team_id
                                             ORDER BY game_date, game_id))::INT AS round_no
    FROM marked
), tallied AS (
    SELECT *, count(*) FILTER (win_loss = 'W') OVER series AS won, count(*) OVER series AS played
    FROM numbered
    WINDOW series AS (PARTITION BY season, team_id, round_no ORDER BY game_date, game_id)
)
SELECT season, team_id, round_no, opponent_team_id, max(won) AS wins, max(played - won) AS losses,
       max(played - 2 * won) AS largest_deficit
FROM tallied
GROUP BY season, team_id, round_no, opponent_team_id
HAVING wins > losses AND largest_deficit >= 2
