WITH RECURSIVE exits AS (
    SELECT season, team_id, CASE WHEN losses > wins THEN opponent_team_id END AS eliminated_by
    FROM {playoff_rounds}
    QUALIFY round_no = max(round_no) OVER (PARTITION BY season, team_id)
), walks AS (
    SELECT season, team_id, team_id AS reached, [team_id] AS visited FROM exits
    UNION ALL
    SELECT w.season, w.team_id, e.eliminated_by, list_append(visited, e.eliminated_by)
    FROM walks w JOIN exits e ON e.season = w.season AND e.team_id = w.reached
    WHERE e.eliminated_by IS NOT NULL AND NOT list_contains(visited, e.eliminated_by)
), ends AS (
    SELECT w.season, w.team_id, reached AS survivor_id, (len(visited) - 1)::INT AS chain_length
    FROM walks w LEFT JOIN exits e ON e.season = w.season AND e.team_id = w.reached
    WHERE e.eliminated_by IS NULL
)
SELECT * FROM exits LEFT JOIN ends USING (season, team_id)
