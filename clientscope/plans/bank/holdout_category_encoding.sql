-- uses: _credit_rows, _frequency_index, region_index
-- Held-out borrower rows indexed with the training vocabularies.
SELECT r.account_id, r.credit_grade,
       CAST(coalesce(f.index, (SELECT count(*) FROM _frequency_index)) AS DOUBLE) AS frequency_index,
       CAST(coalesce(g.index, (SELECT count(*) FROM region_index)) AS DOUBLE) AS region_index
FROM _credit_rows r
LEFT JOIN _frequency_index f ON f.usage_frequency = r.usage_frequency
LEFT JOIN region_index g ON g.region = r.region
WHERE r.side = 'test'
