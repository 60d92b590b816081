-- uses: sales_clean
-- Training customers by descending line count, ties by code.
WITH train AS (
    SELECT * FROM sales_clean
    WHERE CAST('0x' || substr(md5('42:' || boleta || ':' || codigo), 1, 8) AS BIGINT) % 10000 < 7000
)
SELECT cliente, n_lines, CAST(row_number() OVER (ORDER BY n_lines DESC, cliente) - 1 AS INTEGER) AS index
FROM (SELECT cliente, count(*) AS n_lines FROM train GROUP BY cliente)
