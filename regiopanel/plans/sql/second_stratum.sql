-- Prevalence per year, location and second-stratum level.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
)
SELECT Year AS year, LocationAbbr AS state, LocationDesc AS state_name,
       StratificationCategory2 AS strat_category2, Stratification2 AS strat_value2,
       AVG(CASE WHEN any_dis THEN dv END) AS disability_prevalence,
       COUNT(CASE WHEN any_dis THEN dv END) AS n_values
FROM facts GROUP BY ALL
