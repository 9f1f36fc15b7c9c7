-- State-years whose rounded prevalence is strictly above 98% of the highest.
WITH facts AS (
  SELECT *,
         CASE WHEN regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(Data_Value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS dv,
         (StratificationCategory1 = 'Disability Status' AND Stratification1 = 'Any Disability') AS any_dis
  FROM survey_records WHERE Data_Value IS NOT NULL
),
latest AS (
  SELECT * FROM education_payloads
  WHERE status = 200 AND year BETWEEN 2015 AND 2022
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY requested_at DESC, request_id DESC) = 1
),
items AS (
  SELECT request_id, year, unnest(j) AS item, generate_subscripts(j, 1) AS pos
  FROM (SELECT request_id, year, from_json(body, '[["VARCHAR"]]') AS j FROM latest)
),
edu AS (
  SELECT request_id, year, item[1] AS state, item[3] AS state_code,
         CASE WHEN regexp_full_match(item[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(item[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percent
  FROM items WHERE pos > 1
),
state_year AS (
  SELECT Year AS year, LocationAbbr AS state, LocationDesc AS state_name,
         AVG(CASE WHEN any_dis THEN dv END) AS disability_prevalence
  FROM facts GROUP BY Year, LocationAbbr, LocationDesc
),
yearly AS (
  SELECT y.year, y.disability_prevalence, i.avg_median_income
  FROM (SELECT Year AS year, AVG(CASE WHEN any_dis THEN dv END) AS disability_prevalence
        FROM facts WHERE Year IS NOT NULL GROUP BY Year) y
  JOIN (SELECT Year AS year, AVG(Median_Income) AS avg_median_income
        FROM income_estimates WHERE Stratification = 'Region' GROUP BY Year) i ON y.year = i.year
),
by_edu AS (
  SELECT f.Year AS year, f.LocationAbbr AS state, f.LocationDesc AS state_name, e.percent AS education_rate,
         CAST(round(CAST(AVG(CASE WHEN f.any_dis THEN f.dv END) AS DECIMAL(38,12)), 2) AS DOUBLE) AS disability_prevalence
  FROM facts f JOIN (SELECT DISTINCT year, state, percent FROM edu) e
    ON f.Year = e.year AND f.LocationDesc = e.state
  GROUP BY f.Year, f.LocationAbbr, f.LocationDesc, e.percent
)
SELECT * FROM by_edu WHERE disability_prevalence > 0.98 * (SELECT MAX(disability_prevalence) FROM by_edu)
