-- Codes with several names and names with several codes.
WITH pairs AS (SELECT LocationAbbr AS state, LocationDesc AS state_name, COUNT(*) AS n_rows
               FROM survey_records GROUP BY 1, 2),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY state) AS code_names,
                COUNT(*) OVER (PARTITION BY state_name) AS name_codes FROM pairs)
SELECT state, state_name, n_rows,
       CASE WHEN code_names > 1 THEN 'code_has_names' ELSE 'name_has_codes' END AS kind
FROM k WHERE code_names > 1 OR name_codes > 1
