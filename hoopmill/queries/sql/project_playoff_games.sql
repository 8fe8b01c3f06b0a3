WITH landed AS (
    SELECT payload_id, league_id, season, fetched_at, row_position,
           txt['GAME_ID'] AS game_id,
           game_date,
           try_cast(trunc(num['TEAM_ID']) AS BIGINT) AS team_id,
           txt['MATCHUP'] AS matchup,
           try_cast(trunc(num['PTS']) AS INT) AS pts,
           txt['WL'] AS win_loss
    FROM {landed_rows}
    WHERE endpoint = 'leaguegamelog'
)
SELECT *,
       (SELECT max(teams.team_id) FROM teams
        WHERE teams.league_id = landed.league_id
          AND team_abbr = trim(string_split(
                  matchup, if(contains(matchup, ' vs. '), ' vs. ', ' @ '))[2], ' ')
       ) AS opponent_team_id
FROM landed
WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND game_date IS NOT NULL
