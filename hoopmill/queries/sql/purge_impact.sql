WITH sides AS (
    SELECT *, team_id BETWEEN 9000000001 AND 9000000018 AS is_purged,
           is_purged OR opponent_id BETWEEN 9000000001 AND 9000000018 AS goes
    FROM {team_game_rows}
), tallies AS (
    SELECT team_id, season, is_purged, min(game_date) FILTER (goes) AS first_change,
           count(*) AS played, count(*) FILTER (won) AS wins,
           count(*) FILTER (NOT goes) AS kept, count(*) FILTER (won AND NOT goes) AS kept_wins
    FROM sides GROUP BY ALL
)
SELECT team_id, season, first_change, played - kept AS games_deleted,
       wins || '-' || (played - wins) AS record_before,
       ((2000 * wins + played) // (2 * played)) / 1000 AS win_pct_before,
       kept_wins || '-' || (kept - kept_wins) AS record_after,
       ((2000 * kept_wins + kept) // nullif(2 * kept, 0)) / 1000 AS win_pct_after,
       is_purged, team_name, coalesce(is_active, false) AS is_active
FROM tallies LEFT JOIN teams USING (team_id)
WHERE kept < played
