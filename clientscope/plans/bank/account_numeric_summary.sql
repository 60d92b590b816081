-- uses: account_features_complete
-- Count, mean, sample standard deviation, min and max of each numeric feature.
SELECT 'n_transactions' AS column_name, count(n_transactions) AS n_values, avg(n_transactions) AS mean, stddev_samp(n_transactions) AS stddev, min(n_transactions) AS min, max(n_transactions) AS max FROM account_features_complete
UNION ALL
SELECT 'total_amount' AS column_name, count(total_amount) AS n_values, avg(total_amount) AS mean, stddev_samp(total_amount) AS stddev, min(total_amount) AS min, max(total_amount) AS max FROM account_features_complete
UNION ALL
SELECT 'avg_salary' AS column_name, count(avg_salary) AS n_values, avg(avg_salary) AS mean, stddev_samp(avg_salary) AS stddev, min(avg_salary) AS min, max(avg_salary) AS max FROM account_features_complete
UNION ALL
SELECT 'entrepreneurs' AS column_name, count(entrepreneurs) AS n_values, avg(entrepreneurs) AS mean, stddev_samp(entrepreneurs) AS stddev, min(entrepreneurs) AS min, max(entrepreneurs) AS max FROM account_features_complete
UNION ALL
SELECT 'inhabitants' AS column_name, count(inhabitants) AS n_values, avg(inhabitants) AS mean, stddev_samp(inhabitants) AS stddev, min(inhabitants) AS min, max(inhabitants) AS max FROM account_features_complete
UNION ALL
SELECT 'urban_ratio' AS column_name, count(urban_ratio) AS n_values, avg(urban_ratio) AS mean, stddev_samp(urban_ratio) AS stddev, min(urban_ratio) AS min, max(urban_ratio) AS max FROM account_features_complete
UNION ALL
SELECT 'unemployment' AS column_name, count(unemployment) AS n_values, avg(unemployment) AS mean, stddev_samp(unemployment) AS stddev, min(unemployment) AS min, max(unemployment) AS max FROM account_features_complete
UNION ALL
SELECT 'crimes' AS column_name, count(crimes) AS n_values, avg(crimes) AS mean, stddev_samp(crimes) AS stddev, min(crimes) AS min, max(crimes) AS max FROM account_features_complete
