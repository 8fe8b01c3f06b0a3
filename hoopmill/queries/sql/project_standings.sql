SELECT payload_id, league_id, season, fetched_at, row_position,
       try_cast(trunc(num['TeamID']) AS BIGINT) AS team_id,
       txt['Conference'] AS conference,
       try_cast(trunc(num['PlayoffRank']) AS INT) AS conference_rank,
       try_cast(trunc(num['WINS']) AS INT) AS wins,
       try_cast(trunc(num['LOSSES']) AS INT) AS losses,
       try_cast(num['WinPCT'] AS DECIMAL(5, 3)) AS win_pct,
       try_cast(num['ConferenceGamesBack'] AS DECIMAL(5, 1)) AS games_back
FROM {landed_rows}
WHERE endpoint = 'leaguestandingsv3' AND team_id IS NOT NULL
