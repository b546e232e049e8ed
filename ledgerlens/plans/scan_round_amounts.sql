-- Reference SQL (scan round amounts) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1))
SELECT customer_id, count(*) AS n_round, sum(amount) AS total, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM clean WHERE lower(trim(direction)) = 'debit' AND amount > 0 AND amount % 500 = 0
GROUP BY 1 HAVING count(*) >= 3
