-- Clients connected through shared accounts, by following every chain.
WITH RECURSIVE held AS (
    SELECT DISTINCT d.client_id, d.account_id FROM disp d JOIN client USING (client_id) JOIN bank_accounts USING (account_id)
), links AS (
    SELECT DISTINCT a.client_id AS x, b.client_id AS y FROM held a JOIN held b USING (account_id)
), reach(client_id, other) AS (
    SELECT client_id, client_id FROM client
    UNION
    SELECT r.client_id, l.y FROM reach r JOIN links l ON l.x = r.other
), grouped AS (
    SELECT client_id, min(other) AS group_id, count(*) AS n_clients FROM reach GROUP BY client_id
), accounts AS (
    SELECT DISTINCT g.group_id, h.account_id FROM grouped g JOIN held h USING (client_id)
), borrowed AS (
    SELECT a.group_id, count(DISTINCT a.account_id) AS n_accounts, count(l.loan_id) AS n_loans,
           sum(TRY_CAST(l.amount AS DECIMAL(38, 18))) AS total
    FROM accounts a LEFT JOIN loans l USING (account_id) GROUP BY a.group_id
)
SELECT client_id, group_id, n_clients, coalesce(n_accounts, 0) AS n_accounts, coalesce(n_loans, 0) AS n_loans,
       coalesce(CAST(CAST(total AS VARCHAR) AS DOUBLE), 0) AS total_loans
FROM grouped LEFT JOIN borrowed USING (group_id)
