-- Each landed row: its `cells` by place, and by header as text (`txt`) and as a number (`num`).
WITH numbered AS (
    SELECT payload_id, league_id, endpoint, season, fetched_at, flat, headers,
           (generate_subscripts(row_set, 1) - 1)::INT AS row_position,
           json_extract_string(unnest(row_set), '$[*]') AS cells,
           list_distinct(coalesce(headers, [])) AS labels
    FROM {responses}
), named AS (
    SELECT *, [cells[list_position(headers, label)] FOR label IN labels] AS texts FROM numbered
), mapped AS (
    SELECT *, map(labels, texts) AS txt,
           map(labels, [try_cast(cell AS DECIMAL(38, 12)) FOR cell IN texts]) AS num
    FROM named
)
SELECT *,
       CASE WHEN regexp_matches(txt['GAME_DATE'], '^\d\d\d\d-\d\d-\d\d')
            THEN try_cast(left(txt['GAME_DATE'], 10) AS DATE) END AS game_date
FROM mapped
