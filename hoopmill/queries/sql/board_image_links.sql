WITH ids AS (
    SELECT 'upset_board' AS board, league_id, season, seed_team_id AS team_id, opponent_team_id
    FROM {upset_board}
    UNION ALL BY NAME
    SELECT 'upsetting_teams' AS board, league_id, 'all' AS season, opponent_team_id AS team_id
    FROM {upsetting_teams}
    UNION ALL BY NAME
    SELECT 'mvp_board' AS board, league_id, season, team_id, player_id FROM {mvp_board}
)
SELECT board, league_id, season, team_id,
       'https://img.example.invalid/teams/' || team_id || '.svg' AS logo,
       'https://img.example.invalid/teams/' || opponent_team_id || '.svg' AS opponent_logo,
       'https://img.example.invalid/players/' || player_id || '.png' AS headshot
FROM ids
