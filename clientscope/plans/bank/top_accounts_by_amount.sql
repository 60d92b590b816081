-- uses: account_features
-- The ten account feature rows with the largest turnover.
SELECT CAST(row_number() OVER (
           ORDER BY isnan(total_amount) DESC NULLS LAST, total_amount DESC NULLS LAST,
                    account_id, credit_grade) AS INTEGER) AS rank, *
FROM account_features
ORDER BY rank LIMIT 10
