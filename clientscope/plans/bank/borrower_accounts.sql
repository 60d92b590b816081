-- uses: account_features
-- Account features of accounts holding a graded loan.
SELECT * FROM account_features WHERE credit_grade <> 'No se presto'
