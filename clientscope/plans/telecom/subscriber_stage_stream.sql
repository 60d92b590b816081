-- The subscriber selection staged from arriving files: the same rows as the batch staging.
SELECT customerID, gender, TRY_CAST(MonthlyCharges AS FLOAT) AS MonthlyCharges FROM subscribers
