-- Reference SQL (flag rate by group) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
ls AS (
  SELECT transaction_id, model_version, arg_max(score, scored_at) AS score
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
),
sl AS (SELECT ls.transaction_id, ls.model_version, ls.score, clean.is_anomalous AS label FROM ls JOIN clean USING (transaction_id)),
cd AS (SELECT DISTINCT * FROM customer_profiles),
cust AS (SELECT * FROM cd WHERE customer_id IN (SELECT customer_id FROM cd GROUP BY 1 HAVING count(*) = 1)),
fr AS (
  SELECT sl.transaction_id, sl.score >= 0.5 AS flagged, sl.label, lower(trim(cust.segment)) AS segment,
         cust.declared_risk_rating
  FROM sl JOIN clean USING (transaction_id) JOIN cust ON cust.customer_id = clean.customer_id
  WHERE sl.model_version = 'stacked_v7'
)
SELECT segment AS "group", count(*) AS n, count(*) FILTER (WHERE flagged) AS n_flagged,
       CASE WHEN (count(*)) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE flagged))*1.0/(count(*)) END AS flag_rate, CASE WHEN count(*) = 0 THEN 0.0 ELSE ((count(*) FILTER (WHERE flagged))*1.0/(count(*)) + 1.959963984540054*1.959963984540054/(2.0*(count(*))) - 1.959963984540054*sqrt((count(*) FILTER (WHERE flagged))*1.0/(count(*))*(1-(count(*) FILTER (WHERE flagged))*1.0/(count(*)))/(count(*)) + 1.959963984540054*1.959963984540054/(4.0*(count(*))*(count(*))))) / (1 + 1.959963984540054*1.959963984540054/(count(*))) END AS wilson_low, CASE WHEN count(*) = 0 THEN 0.0 ELSE ((count(*) FILTER (WHERE flagged))*1.0/(count(*)) + 1.959963984540054*1.959963984540054/(2.0*(count(*))) + 1.959963984540054*sqrt((count(*) FILTER (WHERE flagged))*1.0/(count(*))*(1-(count(*) FILTER (WHERE flagged))*1.0/(count(*)))/(count(*)) + 1.959963984540054*1.959963984540054/(4.0*(count(*))*(count(*))))) / (1 + 1.959963984540054*1.959963984540054/(count(*))) END AS wilson_high
FROM fr WHERE segment IS NOT NULL GROUP BY 1
