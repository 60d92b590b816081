-- Column positions, names and Spark type names of the district table.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM (
    SELECT 1 AS position, 'A1' AS column_name, 'bigint' AS data_type
    UNION ALL
    SELECT i, 'A' || i, 'string' FROM range(2, 17) r(i)
)
