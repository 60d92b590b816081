-- District facts A4..A16 read as doubles, NULL when not a number.
SELECT A1, A2, A3,
       TRY_CAST(A4 AS DOUBLE) AS A4, TRY_CAST(A5 AS DOUBLE) AS A5, TRY_CAST(A6 AS DOUBLE) AS A6,
       TRY_CAST(A7 AS DOUBLE) AS A7, TRY_CAST(A8 AS DOUBLE) AS A8, TRY_CAST(A9 AS DOUBLE) AS A9,
       TRY_CAST(A10 AS DOUBLE) AS A10, TRY_CAST(A11 AS DOUBLE) AS A11, TRY_CAST(A12 AS DOUBLE) AS A12,
       TRY_CAST(A13 AS DOUBLE) AS A13, TRY_CAST(A14 AS DOUBLE) AS A14, TRY_CAST(A15 AS DOUBLE) AS A15,
       TRY_CAST(A16 AS DOUBLE) AS A16
FROM districts
