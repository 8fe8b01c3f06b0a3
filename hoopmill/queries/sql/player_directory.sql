WITH players AS (
    SELECT DISTINCT zones.league_id, player_id, season, player_name, team_id, team_abbr
    FROM {build_shooting_zones} zones JOIN teams USING (team_id)
)
SELECT league_id,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY season DESC, player_name NULLS LAST, player_id, team_id
       ) AS list_position,
       player_id, season, player_name, team_id, team_abbr,
       player_name || ' (' || season || ')' AS label,
       'https://img.example.invalid/players/' || player_id || '.png' AS headshot,
       'https://img.example.invalid/teams/' || team_id || '.svg' AS logo
FROM players
