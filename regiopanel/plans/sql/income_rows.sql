-- The income file unchanged.
SELECT * FROM income_estimates
