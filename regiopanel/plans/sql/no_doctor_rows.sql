-- Health rows of the no-personal-doctor metrics, without the race/ethnicity breakdown.
SELECT * FROM health_wide
WHERE Metric LIKE '%Adults Reporting Not Having a Personal Doctor%' AND Metric NOT LIKE '%by Race/Ethnicity%'
