-- uses: _typed_lines
-- Clean receipt lines: typed, unused columns dropped, incomplete lines removed.
SELECT codigo, material, color, item, almacen, boleta, marca, cliente, total_cajas, pares, pago
FROM _typed_lines
WHERE codigo IS NOT NULL AND material IS NOT NULL AND color IS NOT NULL AND item IS NOT NULL AND almacen IS NOT NULL AND boleta IS NOT NULL AND marca IS NOT NULL AND cliente IS NOT NULL AND total_cajas IS NOT NULL AND pares IS NOT NULL AND pago IS NOT NULL AND NOT isnan(total_cajas) AND NOT isnan(pares) AND NOT isnan(pago)
