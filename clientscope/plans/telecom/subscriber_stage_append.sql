-- The staging table after the same selection is appended twice.
SELECT customerID, gender, TRY_CAST(MonthlyCharges AS FLOAT) AS MonthlyCharges FROM subscribers
UNION ALL
SELECT customerID, gender, TRY_CAST(MonthlyCharges AS FLOAT) AS MonthlyCharges FROM subscribers
