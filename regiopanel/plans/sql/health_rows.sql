-- The wide health file as it is.
SELECT * FROM health_wide
