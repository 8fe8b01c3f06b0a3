SELECT * EXCLUDE (raw_data) FROM {merged_player_seasons}
