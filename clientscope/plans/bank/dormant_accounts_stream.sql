-- More than 365 days between two booking dates of an account, or after its last one.
WITH days AS (
    SELECT DISTINCT account_id, CAST(try_strptime('20' || date, '%Y%m%d') AS DATE) AS day
    FROM bank_trans WHERE regexp_full_match(date, '\d{6}') AND try_strptime('20' || date, '%Y%m%d') IS NOT NULL
)
SELECT account_id, day AS last_date, lead(day) OVER (PARTITION BY account_id ORDER BY day) AS resumed_date
FROM days
QUALIFY coalesce(resumed_date, (SELECT max(day) FROM days)) - day > 365
