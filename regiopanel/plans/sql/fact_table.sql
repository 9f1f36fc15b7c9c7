-- The typed fact table: survey rows with a measure, fourteen renamed columns.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
)
SELECT Year AS year, LocationAbbr AS state, LocationDesc AS state_name, Category AS category,
       Indicator AS indicator, Response AS response, Data_Value_Type AS data_value_type,
       CAST(dv AS FLOAT) AS data_value,
       CAST(CASE WHEN regexp_full_match(Number, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 THEN TRY_CAST(regexp_replace(Number, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS FLOAT) AS number,
       TRY_CAST(trunc(WeightedNumber) AS INTEGER) AS weightednumber,
       StratificationCategory1 AS strat_category1, Stratification1 AS strat_value1,
       StratificationCategory2 AS strat_category2, Stratification2 AS strat_value2
FROM facts
