-- Reference SQL (holdout split) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
r AS (SELECT transaction_id, "timestamp", row_number() OVER (ORDER BY "timestamp", transaction_id) - 1 AS rank,
             count(*) OVER () AS n FROM clean),
cut AS (SELECT floor(max(n) * (1 - CAST(0.2 AS DOUBLE))) AS c FROM r),
first AS (SELECT "timestamp" AS first_test_ts FROM r, cut WHERE rank = c)
SELECT transaction_id, CASE WHEN rank < c THEN 'train' ELSE 'test' END AS split, first_test_ts FROM r, cut, first
