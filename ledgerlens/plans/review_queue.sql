-- Reference SQL (review queue) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
ls AS (
  SELECT transaction_id, model_version, arg_max(score, scored_at) AS score
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY ls.score DESC, ls.transaction_id) AS INTEGER) AS rank, ls.transaction_id,
       clean.customer_id, clean.amount, ls.score
FROM ls JOIN clean USING (transaction_id) WHERE ls.model_version = 'stacked_v7' AND ls.score >= 0.5
ORDER BY ls.score DESC, ls.transaction_id LIMIT 50
