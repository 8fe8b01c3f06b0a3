WITH outcomes AS (
    SELECT *, split_part(series_result, '-', 1)::INT AS wins,
           split_part(series_result, '-', 2)::INT AS losses
    FROM {build_playoff_upsets}
)
SELECT season, top.team_id AS seed_team_id, outcomes.league_id, top.conference,
       top.team_abbr AS seed_team, other.team_id AS opponent_team_id, other.team_abbr AS opponent,
       round, series_result, upset_margin,
       upset_margin > 0 AS upset,
       wins + losses = 7 AS went_the_distance,
       if(upset_margin > 0,
          'Eliminated in ' || round || ', ' || losses || '-' || wins,
          'Reached Conference Finals (' || series_result || ')') AS result
FROM outcomes
JOIN teams top ON top.team_id = higher_seed_team_id
JOIN teams other ON other.team_id = lower_seed_team_id
