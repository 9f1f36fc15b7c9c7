-- Each fact row paired with every education row of its name and year.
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
)
SELECT f.Year AS year, f.LocationAbbr AS state, f.LocationDesc AS state_name,
       f.StratificationCategory1 AS strat_category1, f.Stratification1 AS strat_value1,
       CAST(f.dv AS FLOAT) AS data_value, e.percent AS education_rate
FROM facts f JOIN edu e ON f.Year = e.year AND f.LocationDesc = e.state
