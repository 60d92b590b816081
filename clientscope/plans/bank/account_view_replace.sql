-- uses: account_features
-- The view after its second definition: the account features.
SELECT * FROM account_features
