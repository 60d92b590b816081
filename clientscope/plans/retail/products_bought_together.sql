WITH b AS (SELECT DISTINCT boleta, codigo FROM receipt_lines),
n AS (SELECT count(DISTINCT boleta) AS n FROM b),
t AS (SELECT codigo, count(*) AS t FROM b GROUP BY codigo),
p AS (
  SELECT x.codigo AS product_a, y.codigo AS product_b, count(*) AS n_receipts
  FROM b x JOIN b y ON x.boleta = y.boleta AND x.codigo < y.codigo GROUP BY ALL
)
SELECT product_a, product_b, n_receipts, n_receipts / n.n AS support, n_receipts / a.t AS confidence_a_b,
  n_receipts / c.t AS confidence_b_a, n_receipts * n.n / (a.t * c.t) AS lift
FROM p JOIN t a ON a.codigo = product_a JOIN t c ON c.codigo = product_b CROSS JOIN n
