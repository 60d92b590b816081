-- Current transactions of known accounts with the account's district and frequency.
WITH current_trans AS (
    SELECT * FROM bank_trans
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1
)
SELECT t.trans_id, t.account_id, a.district_id, a.frequency, t.amount
FROM current_trans t JOIN bank_accounts a ON a.account_id = t.account_id
