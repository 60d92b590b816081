-- uses: _credit_rows, _frequency_index, region_index
-- The credit feature vector of every borrower row, one row per slot:
-- one-hot frequency, one-hot region, then the eight numeric facts.
WITH nf AS (SELECT count(*) AS n FROM _frequency_index),
     sizes AS (SELECT (SELECT n FROM nf) + (SELECT count(*) FROM region_index) AS n)
SELECT r.account_id, r.credit_grade, CAST(f.index AS INTEGER) AS slot,
       CAST(CASE WHEN f.usage_frequency = r.usage_frequency THEN 1 ELSE 0 END AS DOUBLE) AS value
FROM _credit_rows r CROSS JOIN _frequency_index f
UNION ALL
SELECT r.account_id, r.credit_grade, CAST((SELECT n FROM nf) + g.index AS INTEGER) AS slot,
       CAST(CASE WHEN g.region = r.region THEN 1 ELSE 0 END AS DOUBLE) AS value
FROM _credit_rows r CROSS JOIN region_index g
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 0 AS INTEGER) AS slot, CAST(n_transactions AS DOUBLE) AS value FROM _credit_rows
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 1 AS INTEGER) AS slot, CAST(total_amount AS DOUBLE) AS value FROM _credit_rows
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 2 AS INTEGER) AS slot, CAST(avg_salary AS DOUBLE) AS value FROM _credit_rows
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 3 AS INTEGER) AS slot, CAST(entrepreneurs AS DOUBLE) AS value FROM _credit_rows
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 4 AS INTEGER) AS slot, CAST(inhabitants AS DOUBLE) AS value FROM _credit_rows
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 5 AS INTEGER) AS slot, CAST(urban_ratio AS DOUBLE) AS value FROM _credit_rows
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 6 AS INTEGER) AS slot, CAST(unemployment AS DOUBLE) AS value FROM _credit_rows
UNION ALL
SELECT account_id, credit_grade, CAST((SELECT n FROM sizes) + 7 AS INTEGER) AS slot, CAST(crimes AS DOUBLE) AS value FROM _credit_rows
