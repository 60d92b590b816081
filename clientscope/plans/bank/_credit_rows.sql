-- uses: account_split, account_features_complete
-- Complete borrower rows with their bad-loan label and split side.
SELECT f.*, CASE WHEN f.credit_grade IN ('Inconfiable', 'Dudoso') THEN 1 ELSE 0 END AS label, s.side
FROM account_features_complete f
JOIN account_split s ON s.account_id = f.account_id AND s.credit_grade = f.credit_grade
WHERE f.credit_grade <> 'No se presto'
