-- Usage label of every statement-frequency code, NULL when unknown.
SELECT account_id, frequency,
       CASE frequency WHEN 'POPLATEK MESICNE' THEN 'Uso mensual'
                      WHEN 'POPLATEK TYDNE' THEN 'Uso semanal'
                      WHEN 'POPLATEK PO OBRATU' THEN 'Frecuente' END AS usage_frequency
FROM bank_accounts
