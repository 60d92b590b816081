-- Row count of each registered bank table, repeated rows counted.
SELECT 'account' AS table_name, 'bank_accounts' AS source, count(*) AS n_rows FROM bank_accounts
UNION ALL SELECT 'district', 'districts', count(*) FROM districts
UNION ALL SELECT 'loan', 'loans', count(*) FROM loans
UNION ALL SELECT 'orden', 'payment_orders', count(*) FROM payment_orders
UNION ALL SELECT 'trans', 'bank_trans', count(*) FROM bank_trans
