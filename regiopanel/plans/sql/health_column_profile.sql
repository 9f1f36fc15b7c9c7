-- Per state column of the wide health file: text or not, empty and unreadable cells, known code.
WITH types AS (
  SELECT column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns
  WHERE table_name = 'health_wide' AND column_name NOT IN ('Year', 'Metric', 'Demographic')
),
cells AS (
  SELECT header AS column_name, NULLIF(cell, 'empty') AS cell
  FROM (UNPIVOT (SELECT Year, Metric, Demographic,
                        -- empty cells become a marker so the unpivot keeps them
                        COALESCE(COLUMNS(* EXCLUDE (Year, Metric, Demographic))::VARCHAR, 'empty') FROM health_wide)
        ON COLUMNS(* EXCLUDE (Year, Metric, Demographic)) INTO NAME header VALUE cell)
),
counts AS (
  SELECT column_name, COUNT(*) FILTER (WHERE cell IS NULL) AS n_null,
         COUNT(*) FILTER (WHERE cell IS NOT NULL AND NOT regexp_full_match(cell,
             '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) AS n_unreadable
  FROM cells GROUP BY column_name
)
SELECT t.column_name, t.is_text, COALESCE(c.n_null, 0) AS n_null, COALESCE(c.n_unreadable, 0) AS n_unreadable,
       EXISTS (SELECT 1 FROM survey_records s WHERE s.LocationAbbr = regexp_replace(t.column_name, '^pct_', '')) AS in_survey
FROM types t LEFT JOIN counts c ON c.column_name = t.column_name
