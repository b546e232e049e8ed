-- Reference SQL (dataset profile) over views named like the tables; used to test the Spark job.
SELECT count(*) AS n_rows, count(DISTINCT transaction_id) AS n_distinct_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_txns)) AS n_exact_repeats,
  count(DISTINCT customer_id) AS n_customers, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  avg(CASE WHEN is_anomalous THEN 1.0 ELSE 0.0 END) AS anomaly_rate,
  count(*) FILTER (WHERE amount IS NULL) AS n_null_amount,
  count(*) FILTER (WHERE amount <= 0) AS n_nonpositive_amount,
  count(*) FILTER (WHERE counterparty_id IS NULL) AS n_null_counterparty,
  (SELECT count(*) FROM customer_profiles) AS n_customer_records,
  (SELECT count(DISTINCT customer_id) FROM customer_profiles) AS n_distinct_customer_ids
FROM bank_txns
