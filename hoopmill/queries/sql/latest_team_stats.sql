WITH latest AS (
    SELECT form.*, team_name,
           row_number() OVER (PARTITION BY team_id ORDER BY stat_date DESC)::INT AS recency
    FROM {calculate_team_stats} form JOIN teams USING (team_id)
)
SELECT team_id, stat_date, team_name, recency,
       row_number() OVER (ORDER BY stat_date DESC, team_id) <= 10 AS newest_overall,
       games_played, wins, losses, win_pct, avg_points, avg_opp_points, point_diff, last_5_record
FROM latest
WHERE recency <= 10
