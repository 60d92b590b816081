-- Customers of each first month who bought again, by month.
WITH lines AS (
    SELECT cliente, date_trunc('month', CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE)) AS month, TRY_CAST(pago AS DECIMAL(38, 18)) AS paid
    FROM receipt_lines WHERE regexp_full_match(fecha, '\d{2}/\d{2}/\d{4}') AND try_strptime(fecha, '%d/%m/%Y') IS NOT NULL
), cohorts AS (
    SELECT cliente, min(month) AS cohort_month FROM lines GROUP BY cliente
), sizes AS (
    SELECT cohort_month, count(*) AS n_customers FROM cohorts GROUP BY cohort_month
)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort_month, l.month) AS INTEGER) AS months_since,
       any_value(s.n_customers) AS n_customers, count(DISTINCT l.cliente) AS n_active,
       count(DISTINCT l.cliente) / any_value(s.n_customers) AS retention,
       coalesce(CAST(CAST(sum(l.paid) AS VARCHAR) AS DOUBLE), 0) AS total_paid
FROM lines l JOIN cohorts c ON c.cliente = l.cliente JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, l.month
