WITH keyed AS (
    SELECT *,
           endpoint IN ('leaguegamefinder', 'leaguegamelog') AS is_game,
           if(is_game, txt['GAME_ID'], '') AS game_key,
           try_cast(trunc(CASE endpoint
               WHEN 'leaguedashplayershotlocations' THEN try_cast(cells[1] AS DECIMAL(38, 12))
               WHEN 'leaguedashplayerstats' THEN num['PLAYER_ID']
               WHEN 'leaguestandingsv3' THEN num['TeamID']
               ELSE num['TEAM_ID'] END) AS BIGINT) AS id
    FROM {landed_rows}
), broken AS (
    SELECT *, 'not_null' AS rule FROM keyed
    WHERE id IS NULL OR game_key IS NULL OR (is_game AND game_date IS NULL)
    UNION ALL
    SELECT *, 'duplicate_key' FROM keyed k
    WHERE EXISTS (FROM keyed e WHERE e.payload_id = k.payload_id AND e.id = k.id
                  AND e.game_key = k.game_key AND e.row_position < k.row_position)
    UNION ALL
    SELECT *, 'too_long' FROM keyed
    WHERE length(txt['GAME_ID']) > 50 OR length(txt['MATCHUP']) > 20 OR length(txt['WL']) > 1
       OR length(txt['Conference']) > 10 OR length(if(flat, txt['PLAYER_NAME'], cells[2])) > 100
)
SELECT payload_id, row_position, rule, endpoint, league_id, season FROM broken
