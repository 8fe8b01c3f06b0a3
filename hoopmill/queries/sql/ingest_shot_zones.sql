SELECT * EXCLUDE (raw_data) FROM {merged_shot_zones}
