-- Reference SQL (hourly volume) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1))
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS n_txns, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY 1
