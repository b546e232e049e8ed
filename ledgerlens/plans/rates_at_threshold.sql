-- Reference SQL (rates at threshold) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
ls AS (
  SELECT transaction_id, model_version, arg_max(score, scored_at) AS score
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
),
sl AS (SELECT ls.transaction_id, ls.model_version, ls.score, clean.is_anomalous AS label FROM ls JOIN clean USING (transaction_id))
SELECT 0.5 AS threshold, count(*) FILTER (WHERE score >= 0.5) AS n_flagged,
  count(*) FILTER (WHERE score >= 0.5 AND label) AS tp,
  count(*) FILTER (WHERE score >= 0.5 AND NOT label) AS fp,
  count(*) FILTER (WHERE NOT label) AS n_negative,
  CASE WHEN (count(*) FILTER (WHERE score >= 0.5)) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE score >= 0.5 AND label))*1.0/(count(*) FILTER (WHERE score >= 0.5)) END AS precision,
  CASE WHEN (count(*) FILTER (WHERE label)) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE score >= 0.5 AND label))*1.0/(count(*) FILTER (WHERE label)) END AS recall,
  CASE WHEN (count(*) FILTER (WHERE NOT label)) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE score >= 0.5 AND NOT label))*1.0/(count(*) FILTER (WHERE NOT label)) END AS fp_rate FROM sl WHERE model_version = 'stacked_v7'
