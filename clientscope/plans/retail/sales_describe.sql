-- Columns of the raw receipt export, all read as strings.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
    (1, 'codigo', 'string'),
    (2, 'material', 'string'),
    (3, 'color', 'string'),
    (4, 'item', 'string'),
    (5, 'almacen', 'string'),
    (6, 'boleta', 'string'),
    (7, 'marca', 'string'),
    (8, 'cliente', 'string'),
    (9, 'total_cajas', 'string'),
    (10, 'pares', 'string'),
    (11, 'total', 'string'),
    (12, 'descuento', 'string'),
    (13, 'pago', 'string'),
    (14, 'fecha_ingreso', 'string'),
    (15, 'factura', 'string'),
    (16, 'fecha', 'string'),
    (17, 'hora', 'string'),
    (18, 'vendedor', 'string')
) t(position, column_name, data_type)
