SELECT 'player_directory' AS view_name, count(*) AS row_count FROM {player_directory}
UNION ALL SELECT 'player_zone_profiles', count(*) FROM {player_zone_profiles}
UNION ALL SELECT 'player_cards', count(*) FROM {player_cards}
UNION ALL SELECT 'three_point_trend', count(*) FROM {three_point_trend}
UNION ALL SELECT 'fg_pct_range', count(*) FROM {fg_pct_range}
UNION ALL SELECT 'upset_board', count(*) FROM {upset_board}
UNION ALL SELECT 'upset_summary', count(*) FROM {upset_summary}
UNION ALL SELECT 'upsetting_teams', count(*) FROM {upsetting_teams}
UNION ALL SELECT 'upset_rate_by_season', count(*) FROM {upset_rate_by_season}
UNION ALL SELECT 'upset_rate_by_conference', count(*) FROM {upset_rate_by_conference}
UNION ALL SELECT 'mvp_board', count(*) FROM {mvp_board}
UNION ALL SELECT 'mvp_era_index', count(*) FROM {mvp_era_index}
