-- uses: trans_current_rows
-- Count and turnover of an account's transactions up to each of them.
SELECT trans_id, account_id, date,
       count(*) OVER upto AS n_so_far,
       CAST(CAST(sum(TRY_CAST(amount AS DECIMAL(38, 18))) OVER upto AS VARCHAR) AS DOUBLE) AS total_so_far
FROM trans_current_rows
WINDOW upto AS (PARTITION BY account_id ORDER BY date, trans_id ROWS UNBOUNDED PRECEDING)
