WITH streamed AS {stream_game_upserts}
SELECT * FROM (WITH raw_games AS (FROM streamed) FROM {calculate_team_stats})
