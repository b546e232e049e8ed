-- Reference SQL (wilson interval) over views named like the tables; used to test the Spark job.
WITH latest AS (
  SELECT transaction_id, arg_max(lower(trim(verdict)), (submitted_at, feedback_id)) AS verdict FROM analyst_feedback GROUP BY 1
),
pairs AS (SELECT DISTINCT transaction_id, model_version FROM model_scores),
models AS (SELECT DISTINCT model_version FROM pairs),
agg AS (
  SELECT model_version, count(*) FILTER (WHERE verdict = 'true_positive') AS count, count(*) AS n
  FROM pairs JOIN latest USING (transaction_id) WHERE verdict IN ('true_positive', 'false_positive') GROUP BY 1
),
totals AS (SELECT model_version, coalesce(count, 0) AS count, coalesce(n, 0) AS n FROM models LEFT JOIN agg USING (model_version))
SELECT model_version, count, n, CASE WHEN (n) = 0 THEN 0.0 ELSE (count)*1.0/(n) END AS share, CASE WHEN n = 0 THEN 0.0 ELSE ((count)*1.0/(n) + 1.959963984540054*1.959963984540054/(2.0*(n)) - 1.959963984540054*sqrt((count)*1.0/(n)*(1-(count)*1.0/(n))/(n) + 1.959963984540054*1.959963984540054/(4.0*(n)*(n)))) / (1 + 1.959963984540054*1.959963984540054/(n)) END AS low, CASE WHEN n = 0 THEN 0.0 ELSE ((count)*1.0/(n) + 1.959963984540054*1.959963984540054/(2.0*(n)) + 1.959963984540054*sqrt((count)*1.0/(n)*(1-(count)*1.0/(n))/(n) + 1.959963984540054*1.959963984540054/(4.0*(n)*(n)))) / (1 + 1.959963984540054*1.959963984540054/(n)) END AS high FROM totals
