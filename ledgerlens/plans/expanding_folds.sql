-- Reference SQL (expanding folds) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
r AS (SELECT transaction_id, "timestamp", row_number() OVER (ORDER BY "timestamp", transaction_id) - 1 AS rank,
             count(*) OVER () AS n FROM clean),
p AS (SELECT max(n) AS n, floor(max(n) * CAST(0.4 AS DOUBLE)) AS s FROM r),
f AS (SELECT n, s, floor((n - s) / 4) AS f FROM p),
folds AS (
  SELECT CAST(i AS INTEGER) AS fold, s + i * f AS lo, CASE WHEN i = 3 THEN n ELSE s + (i + 1) * f END AS hi
  FROM f, (SELECT unnest(range(4)) AS i)
)
SELECT fold, transaction_id, CASE WHEN rank < lo THEN 'train' ELSE 'test' END AS role
FROM r, folds WHERE rank < hi
