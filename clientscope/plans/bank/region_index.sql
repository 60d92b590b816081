-- uses: _credit_rows
-- Region vocabulary of the credit model: training borrower rows, most frequent first.
SELECT region, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, region) - 1 AS INTEGER) AS index
FROM (SELECT region, count(*) AS n_rows FROM _credit_rows WHERE side = 'train' GROUP BY region)
