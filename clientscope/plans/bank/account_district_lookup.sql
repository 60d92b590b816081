-- Region and average salary of each account's district, as text.
SELECT a.account_id, a.district_id, d.A3 AS region, d.A11 AS avg_salary
FROM bank_accounts a LEFT JOIN districts d ON d.A1 = a.district_id
