WITH boxes AS (
    SELECT sides.*,
           [try_cast(trunc(try_cast(json_extract_string(
                CASE WHEN json_valid(raw_data) THEN raw_data END,
                '$.team_' || team_id || '.' || header) AS DECIMAL(38, 12))) AS INT)
            FOR header IN ['FGM', 'FGA', 'FG3M', 'FG3A', 'FTM', 'FTA', 'REB', 'AST', 'TOV']] AS box
    FROM {team_game_rows} sides JOIN raw_games USING (game_id)
), rolled AS (
    SELECT team_id, game_date AS stat_date, season,
           row_number() OVER ten AS played,
           sum(box[1]) FILTER (box[2] IS NOT NULL) OVER ten
               / nullif(sum(box[2]) FILTER (box[1] IS NOT NULL) OVER ten, 0) AS fg_pct,
           sum(box[3]) FILTER (box[4] IS NOT NULL) OVER ten
               / nullif(sum(box[4]) FILTER (box[3] IS NOT NULL) OVER ten, 0) AS three_pt_pct,
           sum(box[5]) FILTER (box[6] IS NOT NULL) OVER ten
               / nullif(sum(box[6]) FILTER (box[5] IS NOT NULL) OVER ten, 0) AS ft_pct,
           avg(box[7]) OVER ten AS rebounds_per_game,
           avg(box[8]) OVER ten AS assists_per_game,
           avg(box[9]) OVER ten AS turnovers_per_game
    FROM boxes
    WINDOW ten AS (PARTITION BY team_id, season ORDER BY game_date, game_id, is_away
                   ROWS 9 PRECEDING)
)
SELECT * EXCLUDE (played) FROM rolled
QUALIFY row_number() OVER (PARTITION BY team_id, stat_date ORDER BY played DESC, season DESC) = 1
