-- Mean no-personal-doctor share per (year, state code).
WITH cells AS (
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
)
SELECT year, state, pct_no_doctor FROM health
