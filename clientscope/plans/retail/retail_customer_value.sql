WITH c AS (
  SELECT cliente,
    max(CASE WHEN regexp_full_match(fecha, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END) AS last_sale,
    count(DISTINCT boleta) AS n_receipts,
    coalesce(sum(TRY_CAST(pago AS DECIMAL(38, 18))), 0) AS paid
  FROM receipt_lines GROUP BY cliente
)
SELECT cliente, last_sale, n_receipts, CAST(paid AS DOUBLE) AS total_paid,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_sale NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_grade,
  CAST(1 + 5 * (rank() OVER (ORDER BY n_receipts) - 1) // count(*) OVER () AS INTEGER) AS frequency_grade,
  CAST(1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER () AS INTEGER) AS money_grade
FROM c
