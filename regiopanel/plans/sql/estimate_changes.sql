-- Estimates whose interval shares no point with their interval of the calendar year before.
WITH intervals AS (
  SELECT LocationAbbr AS state, Indicator AS indicator, Response AS response, Data_Value_Type AS data_value_type,
         StratificationCategory1 AS strat_category1, Stratification1 AS strat_value1,
         StratificationCategory2 AS strat_category2, Stratification2 AS strat_value2, Year AS year,
         min(Low_Confidence_Limit) AS low, max(High_Confidence_Limit) AS high
  FROM survey_records
  WHERE Data_Value IS NOT NULL AND Year IS NOT NULL AND NOT isnan(Low_Confidence_Limit) AND NOT isnan(High_Confidence_Limit)
    AND Low_Confidence_Limit <= High_Confidence_Limit
  GROUP BY ALL
)
SELECT n.*, p.low AS previous_low, p.high AS previous_high, CASE WHEN n.low > p.high THEN 'up' ELSE 'down' END AS direction
FROM intervals n JOIN intervals p
  ON p.year = n.year - 1 AND p.state = n.state AND p.indicator = n.indicator AND p.response = n.response
 AND p.data_value_type IS NOT DISTINCT FROM n.data_value_type
 AND p.strat_category1 IS NOT DISTINCT FROM n.strat_category1 AND p.strat_value1 IS NOT DISTINCT FROM n.strat_value1
 AND p.strat_category2 IS NOT DISTINCT FROM n.strat_category2 AND p.strat_value2 IS NOT DISTINCT FROM n.strat_value2
WHERE n.low > p.high OR n.high < p.low
