WITH daily AS (
    SELECT team_id, stat_date, count(*) OVER (PARTITION BY team_id, stat_date) AS copies,
           wins, losses
    FROM raw_team_stats
    QUALIFY row_number() OVER (
        PARTITION BY team_id, stat_date
        ORDER BY ingested_at DESC, wins DESC NULLS LAST, losses DESC NULLS LAST) = 1
)
SELECT daily.*, form.stat_date AS form_date, form.wins AS counted_wins,
       form.losses AS counted_losses,
       coalesce(daily.wins = form.wins AND daily.losses = form.losses, false) AS agrees
FROM daily ASOF LEFT JOIN {calculate_team_stats} form
  ON form.team_id = daily.team_id AND form.stat_date < daily.stat_date
