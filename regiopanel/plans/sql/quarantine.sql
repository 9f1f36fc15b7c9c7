-- Survey rows whose measure or count text is not a plain decimal, with the reason.
SELECT Year, LocationAbbr, LocationDesc, Indicator, Data_Value AS raw_value, 'bad_value' AS reason
FROM survey_records
WHERE Data_Value IS NOT NULL
  AND NOT regexp_full_match(Data_Value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
UNION ALL
SELECT Year, LocationAbbr, LocationDesc, Indicator, Number, 'bad_number'
FROM survey_records
WHERE Number IS NOT NULL
  AND NOT regexp_full_match(Number, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
