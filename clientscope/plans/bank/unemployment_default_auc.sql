-- Exact ROC area of district unemployment as a score for bad loans:
-- the share of (bad, good) loan pairs where the bad loan's district has
-- the higher unemployment, ties counting half.
WITH items AS (
    SELECT CASE WHEN l.status IN ('B', 'D') THEN 1 ELSE 0 END AS label,
           TRY_CAST(d.A13 AS DOUBLE) AS score
    FROM loans l
    JOIN bank_accounts a ON a.account_id = l.account_id
    JOIN districts d ON d.A1 = a.district_id
    WHERE l.status IN ('A', 'B', 'C', 'D') AND TRY_CAST(d.A13 AS DOUBLE) IS NOT NULL
), counts AS (
    SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM items
), pairs AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
    FROM items p JOIN items n ON p.label = 1 AND n.label = 0
)
SELECT n_pos, n_neg,
       CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE wins / (n_pos * n_neg) END AS auc
FROM counts, pairs
