-- Every income column as text.
SELECT CAST(Year AS VARCHAR) AS Year, Stratification, Characteristic,
       CAST(Population_Thousands AS VARCHAR) AS Population_Thousands, CAST(Median_Income AS VARCHAR) AS Median_Income,
       CAST(Median_Income_MOE AS VARCHAR) AS Median_Income_MOE, CAST(Mean_Income AS VARCHAR) AS Mean_Income
FROM income_estimates
