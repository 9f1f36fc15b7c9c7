-- Distinct first-stratum (category, value) pairs of fact rows.
SELECT DISTINCT StratificationCategory1 AS strat_category, Stratification1 AS strat_value
FROM survey_records WHERE Data_Value IS NOT NULL
