-- State-years where the stored documents and the latest responses differ.
WITH latest AS (
  SELECT year, body FROM education_payloads WHERE status = 200 AND year BETWEEN 2015 AND 2022
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY requested_at DESC, request_id DESC) = 1
), items AS (
  SELECT year, unnest(j) AS item, generate_subscripts(j, 1) AS pos FROM (SELECT year, from_json(body, '[["VARCHAR"]]') AS j FROM latest)
), new AS (
  SELECT year, nfc_normalize(item[1]) AS state, TRY_CAST(item[2] AS DOUBLE) AS new_value FROM items WHERE pos > 1 AND item[1] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year, nfc_normalize(item[1]) ORDER BY pos DESC) = 1
), old AS (
  SELECT year, nfc_normalize(state) AS state, CASE WHEN NOT isnan(percent_bachelors_or_higher) THEN percent_bachelors_or_higher END AS old_value
  FROM education_docs WHERE year IN (SELECT year FROM latest)
  QUALIFY row_number() OVER (PARTITION BY year, nfc_normalize(state) ORDER BY _id DESC) = 1
)
SELECT coalesce(n.year, o.year)::INT AS year, coalesce(n.state, o.state) AS state,
       CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'changed' END AS change, old_value, new_value
FROM new n FULL JOIN old o ON n.year = o.year AND n.state = o.state
WHERE o.year IS NULL OR n.year IS NULL OR old_value IS DISTINCT FROM new_value
