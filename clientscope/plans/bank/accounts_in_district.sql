-- The accounts of district 1.
SELECT * FROM bank_accounts WHERE district_id = 1
