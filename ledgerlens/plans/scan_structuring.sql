-- Reference SQL (scan structuring) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
c AS (SELECT * FROM clean WHERE lower(trim(direction)) = 'debit' AND amount >= 8500 AND amount <= 9950)
SELECT a.transaction_id, a.customer_id, a."timestamp", a.amount, count(*) AS n_in_window
FROM c a JOIN c b ON a.customer_id = b.customer_id
  AND b."timestamp" >= a."timestamp" - INTERVAL 48 HOUR AND b."timestamp" <= a."timestamp"
GROUP BY a.transaction_id, a.customer_id, a."timestamp", a.amount HAVING count(*) >= 3
