-- uses: trans_current_rows
-- Every instalment of a loan, with the bookings between the due date before it and its own.
WITH dated AS (
    SELECT *, CAST(try_strptime('20' || date, '%Y%m%d') AS DATE) AS day FROM trans_current_rows
), terms AS (
    SELECT *, CAST(try_strptime('20' || date, '%Y%m%d') AS DATE) AS start FROM loans
), due AS (
    SELECT loan_id, account_id, CAST(i AS INTEGER) AS instalment,
           CAST(start + to_months(CAST(i - 1 AS INTEGER)) AS DATE) AS after_date,
           CAST(start + to_months(CAST(i AS INTEGER)) AS DATE) AS due_date,
           TRY_CAST(payments AS DOUBLE) AS amount_due
    FROM terms, unnest(range(1, CAST(duration AS INTEGER) + 1)) AS u(i)
    WHERE start IS NOT NULL
)
SELECT d.loan_id, d.instalment, d.due_date, d.amount_due,
       count(t.trans_id) AS n_transactions,
       count(t.trans_id) FILTER (t.k_symbol = 'LOAN PAYMENT') AS n_payments,
       coalesce(CAST(CAST(sum(TRY_CAST(t.amount AS DECIMAL(38, 18))) FILTER (t.k_symbol = 'LOAN PAYMENT') AS VARCHAR) AS DOUBLE), 0) AS amount_paid
FROM due d
LEFT JOIN dated t ON t.account_id = d.account_id AND t.day > d.after_date AND t.day <= d.due_date
GROUP BY ALL
