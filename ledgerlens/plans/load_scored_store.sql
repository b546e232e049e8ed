-- Reference SQL (load scored store) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
ls AS (
  SELECT transaction_id, model_version, arg_max(score, scored_at) AS score
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
)
SELECT clean.transaction_id, clean.customer_id, clean."timestamp", clean.amount, ls.score AS anomaly_probability,
       ls.score >= 0.5 AS is_flagged
FROM clean JOIN ls USING (transaction_id) WHERE ls.model_version = 'stacked_v7'
