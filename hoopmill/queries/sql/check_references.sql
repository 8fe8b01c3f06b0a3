WITH games AS {process_games},
upsets AS {build_playoff_upsets},
uses(table_name, column_name, team_id) AS (
    SELECT 'games', 'home_team_id', home_team_id FROM games
    UNION ALL SELECT 'games', 'away_team_id', away_team_id FROM games
    UNION ALL SELECT 'games', 'winner_id', winner_id FROM games
    UNION ALL SELECT 'player_shooting_zones', 'team_id', team_id FROM {build_shooting_zones}
    UNION ALL SELECT 'playoff_upsets', 'higher_seed_team_id', higher_seed_team_id FROM upsets
    UNION ALL SELECT 'playoff_upsets', 'lower_seed_team_id', lower_seed_team_id FROM upsets
    UNION ALL SELECT 'mvp_winners', 'team_id', team_id FROM mvp_winners
)
SELECT *, count(*) AS row_count
FROM uses
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams)
GROUP BY ALL
