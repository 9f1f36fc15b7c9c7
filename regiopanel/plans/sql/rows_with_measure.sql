-- Survey rows that carry a measure, every column unchanged.
SELECT * FROM survey_records WHERE Data_Value IS NOT NULL
