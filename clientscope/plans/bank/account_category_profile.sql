-- uses: account_features_complete
-- Value frequencies of four account feature columns over complete rows.
SELECT 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, count(*) AS n_rows
FROM account_features_complete GROUP BY ALL
UNION ALL SELECT 'credit_grade', credit_grade, count(*) FROM account_features_complete GROUP BY ALL
UNION ALL SELECT 'usage_frequency', usage_frequency, count(*) FROM account_features_complete GROUP BY ALL
UNION ALL SELECT 'region', region, count(*) FROM account_features_complete GROUP BY ALL
