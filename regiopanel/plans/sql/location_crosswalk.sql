-- Survey codes with their usual name, education-service code and health column.
WITH names AS (
  SELECT LocationAbbr AS state, trim(LocationDesc) AS name, count(*) AS n FROM survey_records GROUP BY ALL
), named AS (
  SELECT state, name AS state_name FROM names
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY n DESC, encode(name)) = 1
), items AS (
  SELECT unnest(j[2:]) AS item FROM (SELECT from_json(body, '[["VARCHAR"]]') AS j FROM education_payloads WHERE status = 200)
), codes AS (
  SELECT lower(nfc_normalize(trim(item[1]))) AS key, min(item[3]) AS state_code FROM items WHERE item[3] <> '' GROUP BY 1
), health_columns AS (
  SELECT column_name FROM (DESCRIBE health_wide)
)
SELECT state, state_name, state_code, column_name AS health_column
FROM named
LEFT JOIN codes ON key = lower(nfc_normalize(state_name))
LEFT JOIN health_columns ON column_name = 'pct_' || state
