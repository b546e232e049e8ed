-- Reference SQL (amount distribution) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
cd AS (SELECT DISTINCT * FROM customer_profiles),
cust AS (SELECT * FROM cd WHERE customer_id IN (SELECT customer_id FROM cd GROUP BY 1 HAVING count(*) = 1)),
r AS (
  SELECT lower(trim(cust.segment)) AS segment, clean.is_anomalous,
         CAST(floor(log10(least(clean.amount, 20000)) * 10) AS INTEGER) AS bin
  FROM clean JOIN cust USING (customer_id) WHERE clean.amount > 0
),
l AS (
  SELECT 'segment' AS "by", segment AS "group", bin FROM r
  UNION ALL SELECT 'label', CASE WHEN is_anomalous THEN 'true' ELSE 'false' END, bin FROM r
)
SELECT "by", "group", bin, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY "by", "group") AS share
FROM l GROUP BY 1, 2, 3
