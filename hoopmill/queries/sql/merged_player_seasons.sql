-- `raw_player_season_stats` after the load, with the part of `raw_data` that later steps read.
WITH versions AS (
    SELECT * RENAME (fetched_at AS ingested_at),
           json_object('FGA', fga, 'FTA', fta)::VARCHAR AS raw_data
    FROM {project_player_seasons}
    UNION ALL BY NAME
    SELECT * FROM raw_player_season_stats
)
SELECT player_id, season, league_id, player_name, team_id, games_played, points_per_game,
       rebounds_per_game, assists_per_game, steals_per_game, blocks_per_game, fg_pct, three_pt_pct,
       ft_pct, minutes_per_game, player_efficiency_rating, win_shares, raw_data, ingested_at
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY player_id, season
    ORDER BY ingested_at DESC, payload_id DESC NULLS LAST, row_position DESC) = 1
