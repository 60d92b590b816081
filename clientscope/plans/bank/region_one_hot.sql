-- uses: region_index
-- One-hot slots of every vocabulary region and of an unseen value (NULL).
WITH entries AS (
    SELECT region, index FROM region_index
    UNION ALL SELECT NULL, NULL
)
SELECT e.region, CAST(s.slot AS INTEGER) AS slot,
       CAST(CASE WHEN e.index = s.slot THEN 1 ELSE 0 END AS DOUBLE) AS value
FROM entries e CROSS JOIN (SELECT index AS slot FROM region_index) s
