-- uses: account_features_complete
-- Credit grades of all complete rows, most frequent first.
SELECT credit_grade, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, credit_grade) - 1 AS INTEGER) AS index
FROM (SELECT credit_grade, count(*) AS n_rows FROM account_features_complete GROUP BY credit_grade)
