-- uses: sales_clean
-- Count, mean, sample standard deviation, min and max of boxes, pairs and payment.
SELECT 'total_cajas' AS column_name, count(total_cajas) AS n_values, avg(CAST(total_cajas AS DOUBLE)) AS mean, stddev_samp(CAST(total_cajas AS DOUBLE)) AS stddev, CAST(min(total_cajas) AS DOUBLE) AS min, CAST(max(total_cajas) AS DOUBLE) AS max FROM sales_clean
UNION ALL
SELECT 'pares' AS column_name, count(pares) AS n_values, avg(CAST(pares AS DOUBLE)) AS mean, stddev_samp(CAST(pares AS DOUBLE)) AS stddev, CAST(min(pares) AS DOUBLE) AS min, CAST(max(pares) AS DOUBLE) AS max FROM sales_clean
UNION ALL
SELECT 'pago' AS column_name, count(pago) AS n_values, avg(CAST(pago AS DOUBLE)) AS mean, stddev_samp(CAST(pago AS DOUBLE)) AS stddev, CAST(min(pago) AS DOUBLE) AS min, CAST(max(pago) AS DOUBLE) AS max FROM sales_clean
