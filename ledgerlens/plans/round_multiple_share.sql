-- Reference SQL (round multiple share) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
g AS (
  SELECT CASE WHEN typology = 'round_amount' THEN 'round_amount'
              WHEN typology IS NULL AND is_anomalous = false THEN 'normal' END AS "group", amount
  FROM clean WHERE amount > 0
)
SELECT "group", count(*) AS n, avg(CASE WHEN amount % 500 = 0 THEN 1.0 ELSE 0.0 END) AS share
FROM g WHERE "group" IS NOT NULL GROUP BY 1
