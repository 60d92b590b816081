-- Non-NULL gender values, largest first, ties by value.
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, gender) AS INTEGER) AS rank, gender, n_rows
FROM (SELECT gender, count(*) AS n_rows FROM subscribers WHERE gender IS NOT NULL GROUP BY gender)
