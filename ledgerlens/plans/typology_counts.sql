-- Reference SQL (typology counts) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1))
SELECT typology, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers FROM clean WHERE typology IS NOT NULL GROUP BY 1
