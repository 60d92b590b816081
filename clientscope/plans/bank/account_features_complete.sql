-- uses: account_features
-- Account features with no NULL and no NaN in any column.
SELECT * FROM account_features
WHERE account_id IS NOT NULL AND credit_grade IS NOT NULL AND usage_frequency IS NOT NULL
  AND region IS NOT NULL
  AND n_transactions IS NOT NULL AND NOT isnan(n_transactions)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND avg_salary IS NOT NULL AND NOT isnan(avg_salary)
  AND entrepreneurs IS NOT NULL AND NOT isnan(entrepreneurs)
  AND inhabitants IS NOT NULL AND NOT isnan(inhabitants)
  AND urban_ratio IS NOT NULL AND NOT isnan(urban_ratio)
  AND unemployment IS NOT NULL AND NOT isnan(unemployment)
  AND crimes IS NOT NULL AND NOT isnan(crimes)
