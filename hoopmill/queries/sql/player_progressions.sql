WITH lines AS (
    SELECT shooting.*, minutes_per_game,
           CASE WHEN regexp_matches(season, '^[0-9]{4}') THEN season[:4]::INT END AS year
    FROM {player_true_shooting} shooting JOIN raw_player_season_stats USING (player_id, season)
)
SELECT later.player_id, later.season, later.league_id, earlier.season AS previous_season,
       coalesce(abs(later.year - earlier.year) = 1, false) AS consecutive,
       later.points_per_game, later.points_per_game - earlier.points_per_game AS points_change,
       later.ts_pct, round(later.ts_pct - earlier.ts_pct, 3) AS ts_pct_change,
       later.minutes_per_game, later.minutes_per_game - earlier.minutes_per_game AS minutes_change
FROM lines later
JOIN lines earlier ON earlier.player_id = later.player_id AND earlier.season < later.season
QUALIFY earlier.season = max(earlier.season) OVER (PARTITION BY later.player_id, later.season)
