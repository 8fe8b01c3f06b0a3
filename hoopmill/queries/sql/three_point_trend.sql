SELECT player_id, season, round(sum(zone_frequency) * 100, 1) AS three_pt_rate,
       count(*) OVER (PARTITION BY player_id) AS seasons
FROM {build_shooting_zones}
WHERE zone IN ('Left Corner 3', 'Right Corner 3', 'Above the Break 3')
GROUP BY player_id, season
