-- The first five subscribers by id, ties by every other column, NULL first.
SELECT CAST(row_number() OVER (ORDER BY customerID, gender NULLS FIRST, SeniorCitizen NULLS FIRST, tenure NULLS FIRST, Contract NULLS FIRST, MonthlyCharges NULLS FIRST, TotalCharges NULLS FIRST, Churn NULLS FIRST) AS INTEGER) AS position, *
FROM subscribers
ORDER BY position LIMIT 5
