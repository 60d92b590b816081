-- The latest-loaded version of every transaction.
SELECT * FROM bank_trans
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1
