-- uses: account_features_complete
-- Training or held-out side of every complete row by a seeded hash of its account id.
SELECT account_id, credit_grade,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(account_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 7000
            THEN 'train' ELSE 'test' END AS side
FROM account_features_complete
