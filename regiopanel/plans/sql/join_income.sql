-- Each fact row paired with every regional income row of its year.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
)
SELECT f.Year AS year, f.LocationDesc AS state_name, f.StratificationCategory1 AS strat_category1,
       f.Stratification1 AS strat_value1, CAST(f.dv AS FLOAT) AS data_value,
       i.Characteristic AS characteristic, i.Median_Income AS median_income
FROM facts f JOIN income_estimates i ON f.Year = i.Year AND i.Stratification = 'Region'
