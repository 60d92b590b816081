-- Every account with each of its loans; accounts without a loan once.
SELECT a.account_id, l.loan_id, l.status
FROM bank_accounts a LEFT JOIN loans l ON l.account_id = a.account_id
