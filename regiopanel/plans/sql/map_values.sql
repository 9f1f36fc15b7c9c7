-- Pooled prevalence per code and its position on a colour scale clamped to 40-50.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
),
p AS (SELECT LocationAbbr AS state, AVG(CASE WHEN any_dis THEN dv END) AS disability_prevalence
      FROM facts GROUP BY LocationAbbr, LocationDesc)
SELECT state, disability_prevalence,
       CASE WHEN disability_prevalence IS NOT NULL THEN greatest(40.0, least(50.0, disability_prevalence)) END AS color_value
FROM p
