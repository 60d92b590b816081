-- uses: account_features, account_features_complete
-- Account feature rows before and after dropping incomplete rows.
SELECT (SELECT count(*) FROM account_features) AS n_rows,
       (SELECT count(*) FROM account_features_complete) AS n_complete
