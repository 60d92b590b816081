-- The accounts read back from text: every column a string.
SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(district_id AS VARCHAR) AS district_id,
       frequency, date
FROM bank_accounts
