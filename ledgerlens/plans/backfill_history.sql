-- Reference SQL (backfill history) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
ls AS (
  SELECT transaction_id, model_version, arg_max(score, scored_at) AS score
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
),
s AS (SELECT transaction_id, score FROM ls WHERE model_version = 'stacked_v7')
SELECT clean.transaction_id, clean.customer_id, clean."timestamp", clean.amount,
       coalesce(s.score, 0.0) AS anomaly_probability, coalesce(s.score >= 0.5, false) AS is_flagged,
       CASE WHEN s.score IS NOT NULL THEN clean.is_anomalous END AS is_anomalous,
       CASE WHEN s.score IS NOT NULL THEN clean.typology END AS typology,
       CASE WHEN s.score IS NOT NULL THEN 'scored' ELSE 'backfill' END AS source
FROM clean LEFT JOIN s USING (transaction_id)
