-- All transaction rows and the distinct transaction ids.
SELECT count(*) AS n_rows, count(DISTINCT trans_id) AS n_trans_ids FROM bank_trans
