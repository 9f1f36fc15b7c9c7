-- Regional rows of the income file with four columns.
SELECT Year, Characteristic, Population_Thousands, Median_Income FROM income_estimates WHERE Stratification = 'Region'
