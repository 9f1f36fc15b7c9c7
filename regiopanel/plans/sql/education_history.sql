-- Periods in which each education rate was current, from documents and successful responses.
WITH documents AS (
  SELECT year::INT AS year, nfc_normalize(state) AS state, make_timestamptz(('0x' || _id[:8])::BIGINT * 1000000) AS moment, 0 AS kind, _id,
         0 AS request_id, true AS present, CASE WHEN NOT isnan(percent_bachelors_or_higher) THEN percent_bachelors_or_higher END AS rate
  FROM education_docs
), bodies AS (
  SELECT request_id, year, requested_at, from_json(body, '[["VARCHAR"]]') AS j FROM education_payloads WHERE status = 200
), items AS (
  SELECT request_id, nfc_normalize(item[1]) AS state, TRY_CAST(item[2] AS DOUBLE) AS rate
  FROM (SELECT request_id, unnest(j) AS item, generate_subscripts(j, 1) AS pos FROM bodies) WHERE pos > 1 AND item[1] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id, nfc_normalize(item[1]) ORDER BY pos DESC) = 1
), known AS (
  SELECT year, state FROM documents UNION SELECT year, state FROM items JOIN bodies USING (request_id)
), events AS (
  SELECT * FROM documents
  UNION ALL
  SELECT b.year, k.state, requested_at, 1, '', b.request_id, i.state IS NOT NULL, i.rate
  FROM bodies b JOIN known k ON k.year = b.year LEFT JOIN items i ON i.request_id = b.request_id AND i.state = k.state
), settled AS (
  SELECT year, state, moment, present, rate FROM events
  QUALIFY row_number() OVER (PARTITION BY year, state, moment ORDER BY kind DESC, _id DESC, request_id DESC) = 1
), changes AS (
  SELECT * FROM settled
  WINDOW w AS (PARTITION BY year, state ORDER BY moment)
  QUALIFY coalesce(lag(present) OVER w, false) <> present OR (present AND lag(rate) OVER w IS DISTINCT FROM rate)
), periods AS (
  SELECT *, lead(moment) OVER (PARTITION BY year, state ORDER BY moment) AS valid_to FROM changes
)
SELECT year, state, rate AS percent_bachelors_or_higher, moment::TIMESTAMP AS valid_from, valid_to::TIMESTAMP AS valid_to FROM periods WHERE present
