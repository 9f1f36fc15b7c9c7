-- Pooled prevalence per location, unweighted and weighted by WeightedNumber.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
),
w AS (SELECT *, CASE WHEN any_dis AND dv IS NOT NULL AND WeightedNumber > 0 THEN WeightedNumber END AS wt FROM facts)
SELECT LocationAbbr AS state, LocationDesc AS state_name,
       AVG(CASE WHEN any_dis THEN dv END) AS disability_prevalence,
       SUM(wt * dv) / SUM(wt) AS weighted_prevalence,
       SUM(wt) AS total_weight
FROM w GROUP BY LocationAbbr, LocationDesc
