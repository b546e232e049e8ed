-- Reference SQL (category mix) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
cd AS (SELECT DISTINCT * FROM customer_profiles),
lv AS (
  SELECT 'segment' AS attribute, lower(trim(segment)) AS value FROM cd
  UNION ALL SELECT 'declared_risk_rating', lower(trim(declared_risk_rating)) FROM cd
  UNION ALL SELECT 'channel', lower(trim(channel)) FROM clean
  UNION ALL SELECT 'direction', lower(trim(direction)) FROM clean
)
SELECT attribute, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM lv GROUP BY attribute, value
