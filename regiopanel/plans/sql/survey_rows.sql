-- The survey extract as it is.
SELECT * FROM survey_records
