-- uses: _typed_lines
-- The ten lines with the largest total, reported without the total.
SELECT rank, codigo, material, color, item, almacen, boleta, marca, cliente, total_cajas, pares, pago FROM (
    SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, codigo NULLS FIRST, material NULLS FIRST, color NULLS FIRST, item NULLS FIRST, almacen NULLS FIRST, boleta NULLS FIRST, marca NULLS FIRST, cliente NULLS FIRST, total_cajas NULLS FIRST, pares NULLS FIRST, pago NULLS FIRST) AS INTEGER) AS rank, *
    FROM _typed_lines
) WHERE rank <= 10
