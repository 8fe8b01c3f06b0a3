WITH sides AS (
    SELECT *, team_id IN (SELECT team_id FROM teams WHERE is_active) AS is_valid,
           count(DISTINCT game_id) OVER (PARTITION BY league_id, team_id, game_date) AS that_day
    FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM raw_games)
)
SELECT league_id, count(DISTINCT game_id) AS total_games, count(DISTINCT team_id) AS total_teams,
       min(game_date) AS first_game, max(game_date) AS last_game,
       count(DISTINCT game_id) FILTER (home_team_score IS NULL OR away_team_score IS NULL)
           AS missing_scores,
       count(DISTINCT team_id) FILTER (NOT is_valid) AS invalid_team_ids,
       count(DISTINCT (team_id, game_date)) FILTER (that_day > 1) AS duplicate_team_days,
       total_games - count(DISTINCT game_id) FILTER (NOT is_valid) AS kept_games,
       100 * kept_games / total_games AS completeness_pct
FROM sides
GROUP BY league_id
