-- Per year with a successful response (any year), the latest one's elements.
WITH latest AS (
  SELECT * FROM education_payloads WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY requested_at DESC, request_id DESC) = 1
),
items AS (
  SELECT year, unnest(j) AS item, generate_subscripts(j, 1) AS pos
  FROM (SELECT year, from_json(body, '[["VARCHAR"]]') AS j FROM latest)
)
SELECT CAST(year AS BIGINT) AS year, item[1] AS state, item[3] AS state_code,
       CASE WHEN regexp_full_match(item[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(item[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percent_bachelors_or_higher
FROM items WHERE pos > 1
