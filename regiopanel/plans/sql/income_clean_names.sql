-- The income file with cleaned column names.
SELECT Year AS year, Stratification AS stratification, Characteristic AS characteristic,
       Population_Thousands AS population_thousands, Median_Income AS median_income,
       Median_Income_MOE AS median_income_moe, Mean_Income AS mean_income
FROM income_estimates
