-- National estimates beside the weighted mean of their locations.
WITH rows AS (
  SELECT Year AS year, Indicator AS indicator, Response AS response, Data_Value_Type AS data_value_type,
         StratificationCategory1 AS strat_category1, Stratification1 AS strat_value1,
         StratificationCategory2 AS strat_category2, Stratification2 AS strat_value2, LocationAbbr AS code,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v,
         CASE WHEN isfinite(WeightedNumber) AND WeightedNumber > 0 THEN WeightedNumber END AS w
  FROM survey_records
), nation AS (
  SELECT * EXCLUDE (code, v, w), avg(v) AS national_value FROM rows WHERE code = 'US' AND v IS NOT NULL GROUP BY ALL
), places AS (
  SELECT * EXCLUDE (code, v, w), sum(v * w) / sum(w) AS locations_value, count(DISTINCT code) AS n_locations
  FROM rows WHERE code <> 'US' AND v IS NOT NULL AND w IS NOT NULL GROUP BY ALL
)
SELECT n.*, p.locations_value, p.n_locations,
       CASE WHEN abs(national_value - locations_value) < 1e-6 THEN 0 ELSE national_value - locations_value END AS difference
FROM nation n JOIN places p
  ON p.year IS NOT DISTINCT FROM n.year AND p.indicator = n.indicator AND p.response = n.response
 AND p.data_value_type IS NOT DISTINCT FROM n.data_value_type
 AND p.strat_category1 IS NOT DISTINCT FROM n.strat_category1 AND p.strat_value1 IS NOT DISTINCT FROM n.strat_value1
 AND p.strat_category2 IS NOT DISTINCT FROM n.strat_category2 AND p.strat_value2 IS NOT DISTINCT FROM n.strat_value2
