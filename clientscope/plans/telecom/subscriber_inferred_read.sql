-- Types inferred for the subscriber columns: int, bigint, double or string,
-- judged over the non-empty fields of each column.
WITH names(position, column_name) AS (VALUES (1, 'customerID'), (2, 'gender'), (3, 'SeniorCitizen'), (4, 'tenure'), (5, 'Contract'), (6, 'MonthlyCharges'), (7, 'TotalCharges'), (8, 'Churn')),
fields AS (
    SELECT 'customerID' AS column_name, customerID AS v FROM subscribers
    UNION ALL SELECT 'gender' AS column_name, gender AS v FROM subscribers
    UNION ALL SELECT 'SeniorCitizen' AS column_name, SeniorCitizen AS v FROM subscribers
    UNION ALL SELECT 'tenure' AS column_name, tenure AS v FROM subscribers
    UNION ALL SELECT 'Contract' AS column_name, Contract AS v FROM subscribers
    UNION ALL SELECT 'MonthlyCharges' AS column_name, MonthlyCharges AS v FROM subscribers
    UNION ALL SELECT 'TotalCharges' AS column_name, TotalCharges AS v FROM subscribers
    UNION ALL SELECT 'Churn' AS column_name, Churn AS v FROM subscribers
), judged AS (
    SELECT column_name,
           bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS is_int,
           bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS is_bigint,
           bool_and(regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS is_double
    FROM fields WHERE v IS NOT NULL AND v <> '' GROUP BY column_name
)
SELECT CAST(n.position AS INTEGER) AS position, n.column_name,
       CASE WHEN j.is_int THEN 'int' WHEN j.is_bigint THEN 'bigint'
            WHEN j.is_double THEN 'double' ELSE 'string' END AS data_type
FROM names n LEFT JOIN judged j ON j.column_name = n.column_name
