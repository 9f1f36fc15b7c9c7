-- Every status-200 response decoded, retries and repeats included.
WITH items AS (
  SELECT request_id, year, unnest(j) AS item, generate_subscripts(j, 1) AS pos
  FROM (SELECT request_id, year, from_json(body, '[["VARCHAR"]]') AS j FROM education_payloads WHERE status = 200)
)
SELECT request_id, year, item[1] AS state, item[3] AS state_code,
       CASE WHEN regexp_full_match(item[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(item[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS percent_bachelors_or_higher
FROM items WHERE pos > 1
