-- Reference SQL (daily volume) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST("timestamp" AS DATE)), max(CAST("timestamp" AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM clean
),
per AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE is_anomalous) AS a FROM clean GROUP BY 1)
SELECT days.day, coalesce(per.n, 0) AS n_txns, coalesce(per.a, 0) AS n_anomalous FROM days LEFT JOIN per USING (day)
