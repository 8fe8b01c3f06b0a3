-- Each response once. `row_set` is null unless the body is readable.
WITH delivered AS (
    SELECT *, count(*) AS deliveries FROM api_payloads GROUP BY ALL
), parsed AS (
    SELECT *,
           -- Numbers are quoted first, because the JSON parser would respell them.
           CASE WHEN json_valid(payload) THEN
               regexp_replace(payload, '"((?:[^"\\]|\\.)*)"|(-?\d[\d.eE+-]*)', '"\1\2"', 'g')::JSON
           END AS body,
           endpoint = 'leaguedashplayershotlocations' AS by_place,
           endpoint IN ('leaguegamefinder', 'leaguegamelog', 'leaguestandingsv3',
                        'leaguedashteamstats', 'leaguedashplayerstats') AS flat
    FROM delivered
)
SELECT *,
       CASE WHEN flat THEN json_extract_string(body, '$.resultSets[0].headers[*]') END AS headers,
       CASE WHEN flat AND json_type(body, '$.resultSets[0].headers') = 'ARRAY'
                      AND json_type(body, '$.resultSets[0].rowSet') = 'ARRAY'
            THEN json_extract(body, '$.resultSets[0].rowSet[*]')
            WHEN by_place AND json_type(body, '$.resultSets.rowSet') = 'ARRAY'
            THEN json_extract(body, '$.resultSets.rowSet[*]') END AS row_set
FROM parsed
