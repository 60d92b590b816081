-- Receipt lines with quantities and amounts as 32-bit floats, unused columns dropped.
SELECT codigo, material, color, item, almacen, boleta, marca, cliente,
       TRY_CAST(total_cajas AS FLOAT) AS total_cajas, TRY_CAST(pares AS FLOAT) AS pares,
       TRY_CAST(pago AS FLOAT) AS pago, TRY_CAST(total AS FLOAT) AS total
FROM receipt_lines
