-- Account features: the account summary typed for modelling, with seven
-- numeric district facts read as doubles (NULL when not a number).
WITH current_trans AS (
    SELECT * FROM bank_trans
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1
), activity AS (
    SELECT account_id, count(*) AS n_transactions,
           sum(TRY_CAST(amount AS DECIMAL(38, 18))) AS turnover
    FROM current_trans GROUP BY account_id
), grades AS (
    SELECT DISTINCT account_id,
           CASE status WHEN 'A' THEN 'Excelente candidato' WHEN 'B' THEN 'Inconfiable'
                       WHEN 'C' THEN 'Confiable' WHEN 'D' THEN 'Dudoso'
                       ELSE 'No se presto' END AS credit_grade
    FROM loans
)
SELECT a.account_id,
       CAST(act.n_transactions AS DOUBLE) AS n_transactions,
       CAST(CAST(act.turnover AS VARCHAR) AS DOUBLE) AS total_amount,
       coalesce(g.credit_grade, 'No se presto') AS credit_grade,
       CASE a.frequency WHEN 'POPLATEK MESICNE' THEN 'Uso mensual'
                        WHEN 'POPLATEK TYDNE' THEN 'Uso semanal'
                        WHEN 'POPLATEK PO OBRATU' THEN 'Frecuente' END AS usage_frequency,
       d.A3 AS region,
       TRY_CAST(d.A11 AS DOUBLE) AS avg_salary,
       TRY_CAST(d.A14 AS DOUBLE) AS entrepreneurs,
       TRY_CAST(d.A4 AS DOUBLE) AS inhabitants,
       TRY_CAST(d.A10 AS DOUBLE) AS urban_ratio,
       TRY_CAST(d.A13 AS DOUBLE) AS unemployment,
       TRY_CAST(d.A16 AS DOUBLE) AS crimes
FROM activity act
JOIN bank_accounts a ON a.account_id = act.account_id
LEFT JOIN grades g ON g.account_id = a.account_id
LEFT JOIN districts d ON d.A1 = a.district_id
