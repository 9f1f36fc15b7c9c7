-- Per requested year 2015-2022: attempts, successes, the response used and its elements.
WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2015, 2023)),
latest AS (
  SELECT * FROM education_payloads WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT y.year,
       (SELECT COUNT(*) FROM education_payloads p WHERE p.year = y.year) AS n_attempts,
       (SELECT COUNT(*) FROM education_payloads p WHERE p.year = y.year AND p.status = 200) AS n_ok,
       l.request_id AS used_request_id,
       CAST(COALESCE(greatest(len(from_json(l.body, '[["VARCHAR"]]')) - 1, 0), 0) AS BIGINT) AS n_rows
FROM years y LEFT JOIN latest l ON l.year = y.year
