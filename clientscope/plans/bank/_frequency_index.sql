-- uses: _credit_rows
-- Frequency-label vocabulary of the credit model.
SELECT usage_frequency, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, usage_frequency) - 1 AS INTEGER) AS index
FROM (SELECT usage_frequency, count(*) AS n_rows FROM _credit_rows WHERE side = 'train' GROUP BY usage_frequency)
