WITH split AS (
    SELECT *, generate_subscripts(headers, 1) AS place FROM {landed_rows} WHERE flat
)
SELECT payload_id, row_position, (place - 1)::INT AS column_position, endpoint,
       headers[place] AS header,
       cells[place] AS cell_text,
       CASE WHEN isfinite(try_cast(cells[place] AS DOUBLE))
            THEN try_cast(cells[place] AS DOUBLE) END AS cell_number
FROM split
