WITH measures AS (
    SELECT p.league_id, season, player_id, minutes_per_game,
           unnest(['pts', 'reb', 'ast', 'ts_pct']) AS metric,
           unnest([p.points_per_game::DOUBLE, rebounds_per_game::DOUBLE,
                   assists_per_game::DOUBLE, ts_pct]) AS amount
    FROM raw_player_season_stats p JOIN {player_true_shooting} USING (player_id, season)
)
SELECT w.league_id, w.season, own.metric, w.player_id, own.amount AS mvp_value,
       count(peer.amount) AS peers,
       CASE WHEN own.amount IS NOT NULL
            THEN count(*) FILTER (peer.amount < own.amount) END AS peers_below,
       100 * peers_below / nullif(peers, 0) AS percentile
FROM mvp_winners w
JOIN measures own USING (player_id, season)
LEFT JOIN measures peer
       ON peer.league_id = w.league_id AND peer.season = w.season AND peer.metric = own.metric
      AND peer.player_id <> w.player_id AND peer.minutes_per_game >= 20
GROUP BY w.league_id, w.season, own.metric, w.player_id, own.amount
