-- Lines, receipts and payments at all eight levels of brand, store and material.
SELECT grouping(marca) = 0 AS by_marca, grouping(almacen) = 0 AS by_almacen, grouping(material) = 0 AS by_material,
       marca, almacen, material, count(*) AS n_lines, count(DISTINCT boleta) AS n_receipts,
       coalesce(CAST(CAST(sum(TRY_CAST(pago AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE), 0) AS total_paid
FROM receipt_lines GROUP BY CUBE (marca, almacen, material)
