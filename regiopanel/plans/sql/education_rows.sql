-- Each year's latest successful response decoded into documents (without ids).
WITH latest AS (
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
SELECT CAST(year AS BIGINT) AS year, state, state_code, percent AS percent_bachelors_or_higher FROM edu
