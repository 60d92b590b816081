-- uses: sales_clean
-- Receipt lines before and after removing incomplete lines.
SELECT (SELECT count(*) FROM receipt_lines) AS n_rows, (SELECT count(*) FROM sales_clean) AS n_complete
