SELECT DISTINCT payload_id, league_id, season, fetched_at,
       coalesce(start_date, fetched_at::DATE - 30) AS window_start,
       coalesce(end_date, fetched_at::DATE) AS window_end
FROM api_payloads LEFT JOIN season_calendar USING (season)
WHERE endpoint = 'leaguegamefinder'
