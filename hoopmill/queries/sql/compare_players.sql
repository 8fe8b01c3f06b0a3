WITH profiles AS {player_zone_profiles},
pairs AS (
    SELECT DISTINCT league_id, season, profiles.player_id AS player_id_a,
           winners.player_id AS player_id_b
    FROM (FROM mvp_winners SEMI JOIN profiles USING (league_id, season, player_id)) winners
    JOIN profiles USING (league_id, season)
    WHERE profiles.player_id <> winners.player_id
), a AS (
    SELECT pairs.*, zone, fg_pct, attempt_pct
    FROM pairs JOIN profiles USING (league_id, season) WHERE player_id = player_id_a
), b AS (
    SELECT pairs.*, zone, fg_pct, attempt_pct
    FROM pairs JOIN profiles USING (league_id, season) WHERE player_id = player_id_b
)
SELECT league_id, season, player_id_a, zone, player_id_b,
       a.fg_pct AS fg_pct_a, b.fg_pct AS fg_pct_b,
       a.attempt_pct AS attempt_pct_a, b.attempt_pct AS attempt_pct_b
FROM a FULL JOIN b USING (league_id, season, player_id_a, player_id_b, zone)
