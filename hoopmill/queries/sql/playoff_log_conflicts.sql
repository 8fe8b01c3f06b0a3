WITH games AS (
    SELECT game_id, min(league_id) AS league_id, min(season) AS season, count(*) AS sides
    FROM raw_playoff_games
    GROUP BY game_id
), sides AS (
    SELECT game_id, team_id, opponent_team_id, pts, win_loss IS NOT DISTINCT FROM 'W' AS won
    FROM raw_playoff_games
    WHERE game_id IN (SELECT game_id FROM games WHERE sides = 2)
), facing AS (
    SELECT own.*, other.team_id AS other_id, other.pts AS other_pts, other.won AS other_won
    FROM sides own JOIN sides other ON own.game_id = other.game_id AND own.team_id <> other.team_id
), broken AS (
    SELECT game_id, 'not_two_sides' AS rule FROM games WHERE sides <> 2
    UNION
    SELECT game_id, 'opponents_differ' FROM facing WHERE opponent_team_id IS DISTINCT FROM other_id
    UNION
    SELECT game_id, 'not_one_winner' FROM facing WHERE won = other_won
    UNION
    SELECT game_id, 'winner_outscored' FROM facing WHERE won AND NOT other_won AND pts < other_pts
)
SELECT game_id, rule, league_id, season FROM broken JOIN games USING (game_id)
