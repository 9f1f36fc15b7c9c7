-- Years whose no-doctor correlation exceeds 0.1 in size.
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
cells AS (
  SELECT Year AS year, regexp_replace(header, '^pct_', '') AS state, Demographic AS demographic,
         CASE WHEN regexp_full_match(cell, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(regexp_replace(cell, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percentage
  FROM (UNPIVOT (SELECT Year, Metric, Demographic, COLUMNS(* EXCLUDE (Year, Metric, Demographic))::VARCHAR
                 FROM health_wide
                 WHERE Metric LIKE '%Adults Reporting Not Having a Personal Doctor%'
                   AND Metric NOT LIKE '%by Race/Ethnicity%')
        ON COLUMNS(* EXCLUDE (Year, Metric, Demographic)) INTO NAME header VALUE cell)
),
health AS (
  SELECT year, state, AVG(percentage) AS pct_no_doctor FROM cells
  WHERE percentage IS NOT NULL AND year IS NOT NULL GROUP BY year, state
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
),
paired AS (
  SELECT h.year, h.state, p.state_name, h.pct_no_doctor, p.disability_prevalence
  FROM health h JOIN state_year p ON h.year = p.year AND h.state = p.state
),
year_level AS (
  SELECT j.year, j.state, j.state_name, j.pct_no_doctor, y.avg_median_income, y.disability_prevalence
  FROM paired j JOIN yearly y ON j.year = y.year
),
panel AS (
  SELECT j.year, j.state_name, j.state, j.pct_no_doctor, j.avg_median_income, e.education_rate, e.disability_prevalence
  FROM year_level j JOIN by_edu e ON j.year = e.year AND j.state_name = e.state_name
),
c AS (SELECT year, pct_no_doctor AS x, disability_prevalence AS y FROM paired WHERE year IS NOT NULL),
g AS (
  SELECT year, COUNT(*) AS n_pairs,
         CASE WHEN COUNT(*) >= 2 AND MAX(x) > MIN(x) AND MAX(y) > MIN(y)
              THEN greatest(-1.0, least(1.0, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))) END AS r
  FROM c WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY year
)
SELECT year, r FROM g WHERE abs(r) > 0.1
