-- uses: sales_clean
-- Value frequencies of seven categorical columns over clean lines.
SELECT 'codigo' AS column_name, codigo AS value, count(*) AS n_rows FROM sales_clean GROUP BY codigo
UNION ALL
SELECT 'material' AS column_name, material AS value, count(*) AS n_rows FROM sales_clean GROUP BY material
UNION ALL
SELECT 'color' AS column_name, color AS value, count(*) AS n_rows FROM sales_clean GROUP BY color
UNION ALL
SELECT 'almacen' AS column_name, almacen AS value, count(*) AS n_rows FROM sales_clean GROUP BY almacen
UNION ALL
SELECT 'boleta' AS column_name, boleta AS value, count(*) AS n_rows FROM sales_clean GROUP BY boleta
UNION ALL
SELECT 'marca' AS column_name, marca AS value, count(*) AS n_rows FROM sales_clean GROUP BY marca
UNION ALL
SELECT 'cliente' AS column_name, cliente AS value, count(*) AS n_rows FROM sales_clean GROUP BY cliente
