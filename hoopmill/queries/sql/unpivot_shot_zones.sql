SELECT payload_id, league_id, season, fetched_at, row_position,
       try_cast(trunc(try_cast(cells[1] AS DECIMAL(38, 12))) AS BIGINT) AS player_id,
       cells[2] AS player_name,
       zone,
       try_cast(trunc(try_cast(cells[7 + 3 * place] AS DECIMAL(38, 12))) AS INT) AS fgm,
       try_cast(trunc(try_cast(cells[8 + 3 * place] AS DECIMAL(38, 12))) AS INT) AS fga,
       try_cast(try_cast(cells[9 + 3 * place] AS DECIMAL(38, 12)) AS DECIMAL(5, 3)) AS fg_pct
FROM {landed_rows}, {court_zones}
WHERE endpoint = 'leaguedashplayershotlocations' AND player_id IS NOT NULL
