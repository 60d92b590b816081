-- Credit grade of every loan status.
SELECT loan_id, status,
       CASE status WHEN 'A' THEN 'Excelente candidato' WHEN 'B' THEN 'Inconfiable'
                   WHEN 'C' THEN 'Confiable' WHEN 'D' THEN 'Dudoso'
                   ELSE 'No se presto' END AS credit_grade
FROM loans
