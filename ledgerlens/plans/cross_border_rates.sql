-- Reference SQL (cross border rates) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
cb AS (SELECT * FROM clean WHERE is_cross_border IS NOT NULL)
SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS "group", count(*) AS n, avg(CAST(is_cross_border AS DOUBLE)) AS cross_border_rate FROM cb
UNION ALL SELECT 'label', CASE WHEN is_anomalous THEN 'true' ELSE 'false' END, count(*), avg(CAST(is_cross_border AS DOUBLE)) FROM cb GROUP BY 2
UNION ALL SELECT 'typology', typology, count(*), avg(CAST(is_cross_border AS DOUBLE)) FROM cb GROUP BY 2
