-- One rate for each name and year 2015-2022; gaps between reported years lie on a straight line.
WITH latest AS (
  SELECT year, body FROM education_payloads WHERE status = 200 AND year BETWEEN 2015 AND 2022
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY requested_at DESC, request_id DESC) = 1
), items AS (
  SELECT year, unnest(j) AS item, generate_subscripts(j, 1) AS pos FROM (SELECT year, from_json(body, '[["VARCHAR"]]') AS j FROM latest)
), rates AS (
  SELECT year, nfc_normalize(item[1]) AS state, TRY_CAST(item[2] AS DOUBLE) AS rate FROM items WHERE pos > 1 AND item[1] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY year, nfc_normalize(item[1]) ORDER BY pos DESC) = 1
), grid AS (
  SELECT DISTINCT state, unnest(range(2015, 2023))::INT AS year FROM rates
), near AS (
  SELECT g.year, g.state, r.rate,
         (SELECT max(e.year) FROM rates e WHERE e.state = g.state AND e.year < g.year AND e.rate IS NOT NULL) AS y0,
         (SELECT min(l.year) FROM rates l WHERE l.state = g.state AND l.year > g.year AND l.rate IS NOT NULL) AS y1
  FROM grid g LEFT JOIN rates r ON r.state = g.state AND r.year = g.year
)
SELECT n.year, n.state, coalesce(n.rate, a.rate + (b.rate - a.rate) * (n.year - y0) / (y1 - y0)) AS education_rate,
       CASE WHEN n.rate IS NOT NULL THEN 'reported' WHEN y0 IS NOT NULL AND y1 IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS source
FROM near n LEFT JOIN rates a ON a.state = n.state AND a.year = y0 LEFT JOIN rates b ON b.state = n.state AND b.year = y1
