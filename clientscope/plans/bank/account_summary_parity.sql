-- Account summary with each loan repeating its account's transactions:
-- counts and turnover multiplied by the number of loans of each grade.
WITH current_trans AS (
    SELECT * FROM bank_trans
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1
), activity AS (
    SELECT account_id, count(*) AS n_transactions,
           sum(TRY_CAST(amount AS DECIMAL(38, 18))) AS turnover
    FROM current_trans GROUP BY account_id
), grades AS (
    SELECT account_id, credit_grade, count(*) AS n_loans FROM (
        SELECT account_id,
               CASE status WHEN 'A' THEN 'Excelente candidato' WHEN 'B' THEN 'Inconfiable'
                           WHEN 'C' THEN 'Confiable' WHEN 'D' THEN 'Dudoso'
                           ELSE 'No se presto' END AS credit_grade
        FROM loans) GROUP BY ALL
)
SELECT a.account_id,
       act.n_transactions * coalesce(g.n_loans, 1) AS n_transactions,
       CAST(CAST(act.turnover AS VARCHAR) AS DOUBLE) * coalesce(g.n_loans, 1) AS total_amount,
       coalesce(g.credit_grade, 'No se presto') AS credit_grade,
       CASE a.frequency WHEN 'POPLATEK MESICNE' THEN 'Uso mensual'
                        WHEN 'POPLATEK TYDNE' THEN 'Uso semanal'
                        WHEN 'POPLATEK PO OBRATU' THEN 'Frecuente' END AS usage_frequency,
       d.A3 AS region, d.A11 AS avg_salary, d.A14 AS entrepreneurs
FROM activity act
JOIN bank_accounts a ON a.account_id = act.account_id
LEFT JOIN grades g ON g.account_id = a.account_id
LEFT JOIN districts d ON d.A1 = a.district_id
