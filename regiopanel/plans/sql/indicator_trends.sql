-- Per location and indicator, the slope of the yearly mean any-disability estimate over the years.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
),
yearly AS (
  SELECT LocationAbbr AS state, LocationDesc AS state_name, Indicator AS indicator, Year AS year, AVG(dv) AS v
  FROM facts WHERE any_dis AND Year IS NOT NULL AND dv IS NOT NULL
  GROUP BY LocationAbbr, LocationDesc, Indicator, Year
)
SELECT state, state_name, indicator, COUNT(*) AS n_years, MIN(year) AS first_year, MAX(year) AS last_year,
       CASE WHEN COUNT(*) >= 2 AND MAX(year) > MIN(year) THEN regr_slope(v, year) END AS slope
FROM yearly GROUP BY state, state_name, indicator
