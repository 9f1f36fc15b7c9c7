-- Fact rows of 2019 in the any-disability stratum per location name.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
)
SELECT LocationDesc AS state_name, COUNT(*) AS n_rows, AVG(dv) AS mean_value
FROM facts WHERE Year = 2019 AND Stratification1 = 'Any Disability' GROUP BY LocationDesc
