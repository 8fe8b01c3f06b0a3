-- strip_accents decomposes canonically only, which equals NFKD for names without ligatures.
WITH matches AS (
    SELECT w.league_id, w.season, count(p.player_id) AS n,
           min(p.player_id) AS player_id, min(p.team_id) AS team_id
    FROM mvp_winners w
    LEFT JOIN raw_player_season_stats p
           ON p.league_id = w.league_id AND p.season = w.season
          AND strip_accents(p.player_name) = strip_accents(w.player_name)
    GROUP BY w.league_id, w.season
)
SELECT w.league_id, w.season, if(n = 1, m.player_id, w.player_id) AS player_id, w.player_name,
       if(n = 1, m.team_id, w.team_id) AS team_id, if(n = 1, t.team_abbr, w.team_abbr) AS team_abbr,
       w.player_id AS typed_player_id,
       CASE WHEN n = 0 THEN 'unmatched'
            WHEN n > 1 THEN 'ambiguous'
            WHEN m.player_id = w.player_id THEN 'confirmed'
            ELSE 'corrected' END AS status
FROM mvp_winners w
JOIN matches m USING (league_id, season)
LEFT JOIN teams t ON t.team_id = m.team_id
