-- Per location code: rows, distinct rows (NULL equal to NULL) and extra copies.
WITH n AS (SELECT LocationAbbr, COUNT(*) AS n_rows FROM survey_records GROUP BY LocationAbbr),
d AS (SELECT LocationAbbr, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM survey_records) GROUP BY LocationAbbr)
SELECT n.LocationAbbr, n.n_rows, d.n_distinct, n.n_rows - d.n_distinct AS n_extra
FROM n JOIN d ON n.LocationAbbr IS NOT DISTINCT FROM d.LocationAbbr
