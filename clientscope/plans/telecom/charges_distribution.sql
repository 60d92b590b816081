-- Ten equal-width bins of the staged monthly charges.
WITH vals AS (
    SELECT CAST(TRY_CAST(MonthlyCharges AS FLOAT) AS DOUBLE) AS v FROM subscribers
), present AS (
    SELECT v FROM vals WHERE v IS NOT NULL
), bounds AS (
    SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10.0 AS width FROM present
), binned AS (
    SELECT CASE WHEN hi = lo THEN 1
                ELSE least(CAST(floor((v - lo) / width) AS INTEGER) + 1, 10) END AS bin,
           lo, width
    FROM present, bounds
)
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * width AS bin_lo, lo + bin * width AS bin_hi,
       count(*) AS n_values
FROM binned GROUP BY bin, lo, width
