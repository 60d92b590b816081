-- uses: trans_current_rows
-- Each loan beside its account's transactions of earlier dates.
SELECT l.loan_id, l.account_id,
       max(t.date) AS last_date,
       CASE WHEN regexp_full_match(arg_max(coalesce(t.balance, '?'), (t.date, t.trans_id)), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(arg_max(coalesce(t.balance, '?'), (t.date, t.trans_id)) AS DOUBLE) END AS last_balance,
       count(t.trans_id) AS n_transactions,
       CAST(CAST(sum(TRY_CAST(t.amount AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) AS total_amount
FROM loans l
LEFT JOIN trans_current_rows t ON t.account_id = l.account_id AND t.date < l.date
GROUP BY l.loan_id, l.account_id
