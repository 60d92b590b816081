-- Subscribers by gender and by senior flag, lines by state and churn, in long form.
SELECT 'gender' AS dimension, gender AS value, CAST(NULL AS VARCHAR) AS churn, count(*) AS n_rows
FROM subscribers GROUP BY gender
UNION ALL
SELECT 'SeniorCitizen', SeniorCitizen, NULL, count(*) FROM subscribers GROUP BY SeniorCitizen
UNION ALL
SELECT 'state_churn', state, churn, count(*) FROM line_usage GROUP BY state, churn
