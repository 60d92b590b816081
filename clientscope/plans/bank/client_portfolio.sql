WITH held AS (
  SELECT client_id, account_id, coalesce(bool_or(lower(trim(type)) = 'owner'), false) AS owns
  FROM disp WHERE account_id IN (SELECT account_id FROM bank_accounts) GROUP BY ALL
),
cur AS (
  SELECT account_id, amount FROM bank_trans
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1
),
act AS (SELECT account_id, count(*) AS n, sum(TRY_CAST(amount AS DECIMAL(38, 18))) AS total FROM cur GROUP BY account_id),
lo AS (SELECT account_id, count(*) AS n FROM loans GROUP BY account_id),
per AS (
  SELECT client_id, count(*) FILTER (owns) AS n_owned, count(*) FILTER (NOT owns) AS n_used,
    sum(lo.n) FILTER (owns) AS n_loans, sum(act.n) FILTER (owns) AS n_transactions, sum(total) FILTER (owns) AS total_amount
  FROM held LEFT JOIN act USING (account_id) LEFT JOIN lo USING (account_id) GROUP BY client_id
),
cards AS (SELECT client_id, count(*) AS n_cards FROM card JOIN disp USING (disp_id) GROUP BY client_id)
SELECT c.client_id, d.A3 AS region, CAST(coalesce(n_owned, 0) AS BIGINT) AS n_owned, CAST(coalesce(n_used, 0) AS BIGINT) AS n_used,
  CAST(coalesce(n_cards, 0) AS BIGINT) AS n_cards, CAST(coalesce(n_loans, 0) AS BIGINT) AS n_loans,
  CAST(coalesce(n_transactions, 0) AS BIGINT) AS n_transactions, CAST(total_amount AS DOUBLE) AS total_amount
FROM client c LEFT JOIN districts d ON d.A1 = c.district_id LEFT JOIN per USING (client_id) LEFT JOIN cards USING (client_id)
