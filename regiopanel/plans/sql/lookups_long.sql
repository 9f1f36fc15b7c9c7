-- Distinct categories and indicators of fact rows as (lookup, value).
SELECT DISTINCT 'category' AS lookup, Category AS value FROM survey_records WHERE Data_Value IS NOT NULL
UNION ALL
SELECT DISTINCT 'indicator', Indicator FROM survey_records WHERE Data_Value IS NOT NULL
