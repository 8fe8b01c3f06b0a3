WITH paired AS {pair_team_games},
written AS {ingest_recent_games},
appended AS {landed_team_snapshots},
snapshots AS {ingest_team_snapshots}
SELECT league_id,
       (SELECT count(*) FROM paired t WHERE t.league_id = l.league_id
           AND fetched_at::DATE - game_date BETWEEN 0 AND 7) AS games_fetched,
       (SELECT count(*) FROM written t WHERE t.league_id = l.league_id
           AND action = 'inserted') AS games_inserted,
       (SELECT count(*) FROM written t WHERE t.league_id = l.league_id
           AND action = 'updated') AS games_updated,
       (SELECT count(*) FROM appended t WHERE t.league_id = l.league_id) AS stats_inserted,
       (SELECT count(*) FROM snapshots t WHERE t.league_id = l.league_id) AS stats_stored
FROM (SELECT DISTINCT league_id FROM api_payloads) l
