-- The staged subscriber selection: id and gender as text, monthly charge as a 32-bit float.
SELECT customerID, gender, TRY_CAST(MonthlyCharges AS FLOAT) AS MonthlyCharges FROM subscribers
